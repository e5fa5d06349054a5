"""Jobs over published documents against plain-Python versions."""

from __future__ import annotations

import itertools
import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

import reference_ingest as ref
from cubeframe.operators.published import file_tables, newest_cells
from cubeframe.plans import ingest, published
from cubeframe.sources.px import decode_px

FOLDERS = ["sf0.001", "odd"]
DIMS = ("district", "gender", "age", "origin", "time")


def table(spark, data_root, folder, name):
    return spark.read.parquet(f"{data_root}/{folder}/{name}.parquet").collect()


def reply_cells(payload):
    """``(pos, dims, codes, labels, value)`` of a reply."""
    found = defaultdict(list)
    for _, _, pos, dim, code, label, value in ref.cells(0, "", payload):
        found[pos, value].append((dim, code, label))
    return [(pos, *map(tuple, zip(*cell, strict=True)), value) for (pos, value), cell in found.items()]


def documents(spark, data_root, folder):
    for row in table(spark, data_root, folder, "cube_replies"):
        yield "reply", row.reply_id, row.table_id, row.fetched_at, reply_cells(row.payload)
    for row in table(spark, data_root, folder, "cube_px"):
        yield "px", row.file_id, row.table_id, row.released_at, ref.px_cells(row.payload)


def greatest(values):
    return max(values, key=lambda v: (v is not None, v or 0))


@pytest.mark.parametrize("folder", FOLDERS)
def test_px_cells(spark, data_root, folder):
    want = {(r.file_id, r.table_id, *cell) for r in table(spark, data_root, folder, "px_files") for cell in ref.px_cells(r.payload)}
    got = ingest.px_long(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(want)
    assert {(r.file_id, r.table_id, r.pos, tuple(r.dims), tuple(r.codes), tuple(r.labels), r.value) for r in got} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_reply_table(spark, data_root, folder):
    want = {}
    for r in table(spark, data_root, folder, "jsonstat_replies"):
        for pos, dims, codes, labels, value in reply_cells(r.payload):
            shown = {d: c if d == "age" else label for d, c, label in zip(dims, codes, labels, strict=True)}
            want[r.reply_id, pos] = [r.table_id, *[None if shown.get(d) in ("", "NA") else shown.get(d) for d in DIMS], value]
            if want[r.reply_id, pos][3] is not None:
                want[r.reply_id, pos][3] = int(want[r.reply_id, pos][3])
    result = published.reply_table(spark, f"{data_root}/{folder}")
    assert dict(result.dtypes) == {"reply_id": "bigint", "table_id": "string", "pos": "bigint", "value": "double",
                                   **dict.fromkeys(DIMS, "string"), "age": "bigint"}
    got = result.collect()
    assert len(got) == len(want)
    assert {(r.reply_id, r.pos): [r.table_id, *[r[d] for d in DIMS], r.value] for r in got} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_assembled_cubes(spark, data_root, folder):
    held = defaultdict(list)
    for source, doc, cube, moment, cells in documents(spark, data_root, folder):
        for _, dims, codes, _, value in cells:
            held[cube, *zip(*sorted(zip(dims, codes, strict=True)), strict=True)].append((moment, value, (source, doc)))
    want = set()
    for cell, docs in held.items():
        newest = max(d[0] for d in docs)
        want.add((*cell, greatest([v for m, v, _ in docs if m == newest]), newest, len({d[2] for d in docs}), len({d[1] for d in docs})))
    got = published.assembled_cubes(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(want)
    assert {(r.table_id, tuple(r.dims), tuple(r.codes), *tuple(r)[3:]) for r in got} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_published_cells_against_the_facts_of_their_time(spark, data_root, folder):
    facts = defaultdict(list)
    for r in table(spark, data_root, folder, "cube_cells"):
        facts[r.table_id, *[r[d] for d in DIMS]].append((r.loaded_at, r.value))
    want = set()
    for source, doc, cube, moment, cells in documents(spark, data_root, folder):
        for _, dims, codes, _, value in cells:
            code = dict(zip(dims, codes, strict=True))
            key = (cube, *[code.get(d) for d in DIMS])
            known = [f for f in facts[key] if f[0] <= moment]
            last = max((f[0] for f in known), default=None)
            expected = greatest([v for at, v in known if at == last]) if known else 0.0
            if value != expected:
                want.add((source, doc, *key, value, expected))
    got = [tuple(r) for r in published.reconciled(spark, f"{data_root}/{folder}").collect()]
    assert len(got) == len(want) and set(got) == want


def plain_table(payload):
    """A PX file as ``{(row, column): (row label, column labels, cell)}``."""
    stub, heading, members, _ = ref.px_document(payload)
    rows = [m[0] for m in members[stub[0]]] if stub else [None]
    columns = [tuple(c for c, _ in cell) for cell in itertools.product(*[members[d] for d in heading])]
    labels = [[label for _, label in cell] for cell in itertools.product(*[members[d] for d in heading])]
    parts = defaultdict(list)
    for pos, _, codes, _, value in ref.px_cells(payload):
        inner = dict(zip(stub[1:], codes[1:len(stub)], strict=True)) if stub else {}
        if all(code == "T" or "T" not in [c for c, _ in members[d]] for d, code in inner.items()):
            per_row = math.prod(len(members[d]) for d in stub[1:] + heading)
            parts[pos // per_row if stub else 0, pos % len(columns)].append(value)
    sums = {at: sum(v for v in found if v is not None) if any(v is not None for v in found) else None for at, found in parts.items()}
    decimals = defaultdict(int)
    for (_, column), value in sums.items():
        if value:
            digits = Decimal(f"{value:.6e}").normalize()
            decimals[column] = max(decimals[column], -digits.as_tuple().exponent)

    def text(value, places):
        if value is None:
            return ".."
        if value == 0:
            return "–"
        rounded = Decimal(repr(value)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)
        return f"{rounded:,.{places}f}".translate({44: ".", 46: ","})

    names = [m[1] for m in members[stub[0]]] if stub else [None]
    assert len(rows) == len(names)
    return {(r + 1, c + 1): (names[r], labels[c], text(v, max(decimals[c], 0))) for (r, c), v in sums.items()}


# Made-up files: no stub, no heading, a dimension whose name has a space, equal
# labels, decimals, and a block that does not fit.
ODD_FILES = [
    'HEADING="tid";\nVALUES("tid")="2020","2021";\nDATA=\n1234.5 ".."\n;',
    'STUB="a","place of birth";\r\nVALUES("a")="same","same";\r\nCODES("a")="1","2";\r\n'
    'VALUES("place of birth")="here","there, far",\r\n"Total";\r\nCODES("place of birth")="N","U","T";\r\n'
    'DATA=\r\n1 2 0\r\n4 5 1000000.25;\r\n',
    'STUB="a","b";HEADING="";VALUES("a")="x";VALUES("b")="p","q";DATA="-" "-";',
    'STUB="a";VALUES("a")="x","y";DATA=1 2 3;',
    'TITLE="nothing";',
]


def test_tables_of_odd_files(spark):
    files = spark.createDataFrame([(i, "X", p) for i, p in enumerate(ODD_FILES)], "file_id long, table_id string, payload string")
    decoded = decode_px(files)
    assert {r.file_id for r in decoded.filter("NOT ok").collect()} == {3, 4}
    got = {(r.file_id, r.row_no, r.col_no): (r.row_label, r.col_labels, r.cell) for r in file_tables(decoded.filter("ok")).collect()}
    assert got == {(i, *at): cell for i in range(3) for at, cell in plain_table(ODD_FILES[i]).items()}
    assert got[1, 1, 1] == ("same", [], "–") and got[1, 2, 1] == ("same", [], "1.000.000")


@pytest.mark.parametrize("folder", FOLDERS)
def test_px_tables(spark, data_root, folder):
    want = {(r.file_id, *at): cell for r in table(spark, data_root, folder, "px_files") for at, cell in plain_table(r.payload).items()}
    got = published.px_tables(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(want)
    assert {(r.file_id, r.row_no, r.col_no): (r.row_label, r.col_labels, r.cell) for r in got} == want


def test_newest_document_wins_in_any_order(spark):
    rows = [("px", 1, "2020-01-02", ["b", "a"], ["y", "x"], 5.0), ("reply", 1, "2020-01-02", ["a", "b"], ["x", "y"], None),
            ("reply", 2, "2020-01-01", ["a", "b"], ["x", "y"], 9.0), ("reply", 3, "2020-01-03", ["a"], ["x"], None)]
    cells = spark.createDataFrame(
        [(*r[:2], "T1", *r[2:]) for r in rows],
        "source string, doc_id long, table_id string, moment string, dims array<string>, codes array<string>, value double")
    got = {json.dumps(r.codes): (r.value, r.published, r.n_docs, r.n_values) for r in newest_cells(cells).collect()}
    assert got == {'["x", "y"]': (5.0, "2020-01-02", 3, 3), '["x"]': (None, "2020-01-03", 1, 1)}
    assert re.match("2020", got['["x"]'][1])


def test_largest_file_by_its_own_dimensions(spark, small):
    out = published.latest_of_largest_file(spark, small)
    largest = max(table(spark, small, ".", "px_files"), key=lambda r: (len(ref.px_cells(r.payload)), -r.file_id))
    stub, heading, members, _ = ref.px_document(largest.payload)
    first, last = (stub + heading)[0], (stub + heading)[-1]
    assert out.columns == [first, last, "value"]
    want = defaultdict(float)
    for _, dims, codes, labels, value in ref.px_cells(largest.payload):
        code = dict(zip(dims, codes, strict=True))
        inner = [d for d in dims if d not in (first, last)]
        if code[last] in [c for c, _ in members[last]][-3:] and all(
                code[d] == "T" or "T" not in [c for c, _ in members[d]] for d in inner):
            want[labels[0], labels[-1]] += value or 0
    got = {(r[0], r[1]): r[2] or 0 for r in out.collect()}
    assert got == pytest.approx(dict(want))
