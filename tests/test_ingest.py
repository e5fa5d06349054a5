"""JSON-stat and PX ingest against plain-Python decoders."""

from __future__ import annotations

import json

import pytest

import reference_ingest as ref
from cubeframe.sources import jsonstat, px
from oracle import _norm, _same, _sort_key


def _rows(rows):
    return sorted([tuple(_norm(v) for v in r) for r in rows], key=_sort_key)


def _assert_same(got, expected):
    got, expected = _rows(got), _rows(expected)
    assert len(got) == len(expected)
    assert all(_same(a, b) for a, b in zip(got, expected))


# Made-up replies for the test: a sparse bundle, a dense dataset with an array
# index, one without an index, and a truncated document.
REPLIES = [
    (1, "BED01", json.dumps({"dataset1": {
        "id": ["g", "t"], "size": [2, 2],
        "dimension": {"g": {"label": "køn", "category": {"index": {"K": 1, "M": 0},
                                                          "label": {"M": "Mænd", "K": "Kvinder"}}},
                      "t": {"label": "tid", "category": {"index": ["2020", "2021"]}}},
        "value": {"1": 5, "3": 7}}, "dataset2": {"id": [], "size": []}})),
    (2, "BEE02", json.dumps({"id": ["a"], "size": [3], "dimension": {
        "a": {"label": "age", "category": {"label": {"0": "0 years", "1": "1 year", "2": "2 years"}}}},
        "value": [1.5, None, 3]})),
    (3, "BEN03", '{"id": ["a"], "size": [1], "dimension": {"a": '),
]


@pytest.fixture(scope="module")
def replies(spark):
    return spark.createDataFrame(
        [(i, t, "2026-01-01 00:00:00", p) for i, t, p in REPLIES],
        "reply_id long, table_id string, fetched_at string, payload string",
    ).selectExpr("reply_id", "table_id", "timestamp(fetched_at) AS fetched_at", "payload")


def test_made_up_members(replies):
    expected = [m for i, _, p in REPLIES for m in ref.members(i, p)]
    _assert_same(jsonstat.jsonstat_members(replies).collect(), expected)


def test_made_up_cells(replies):
    decoded = jsonstat.decode_replies(replies)
    cells = jsonstat.jsonstat_cells(decoded)
    expected = [c for i, t, p in REPLIES for c in ref.cells(i, t, p)]
    _assert_same(cells.collect(), expected)
    assert [r.reply_id for r in decoded.filter("NOT ok").collect()] == [3]
    first = {(r.pos, r.dim): (r.code, r.label) for r in cells.filter("reply_id = 1").collect()}
    assert first[(1, "g")] == ("M", "Mænd") and first[(3, "g")] == ("K", "Kvinder")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reply_tables(spark, data_root, folder):
    frame = spark.read.parquet(f"{data_root}/{folder}/jsonstat_replies.parquet")
    rows = frame.collect()
    _assert_same(jsonstat.jsonstat_members(frame).collect(),
                 [m for r in rows for m in ref.members(r.reply_id, r.payload)])
    _assert_same(jsonstat.jsonstat_cells(jsonstat.decode_replies(frame)).collect(),
                 [c for r in rows for c in ref.cells(r.reply_id, r.table_id, r.payload)])


# A made-up PX file: quoted ';' and '=', a value continued over lines, a
# repeated keyword, LF and CRLF line ends, and a data block.
PX_FILE = ('CHARSET="ANSI";\r\nTITLE="Old";\nNOTE="a; b=c";\r\nVALUES("køn")="Mænd",\r\n"Kvinder";\n'
           'TITLE="New title";\r\nSTRAY="open "quote";\r\nLAST=1;\r\nDATA=\r\n1 2 ".." 4;\r\n')


def test_made_up_px(spark):
    frame = spark.createDataFrame([(7, "PX7", PX_FILE)], "file_id long, table_id string, payload string")
    got = {r.keyword: r.value for r in px.px_headers(frame).collect()}
    assert got == {k: v for _, _, k, v in ref.px_headers(7, "PX7", PX_FILE)}
    assert got["TITLE"] == "New title" and got["NOTE"] == "a; b=c"
    assert got['VALUES("køn")'] == "Mænd,Kvinder" and got["LAST"] == "1" and "DATA" not in got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_px_tables(spark, data_root, folder):
    frame = spark.read.parquet(f"{data_root}/{folder}/px_files.parquet")
    expected = [h for r in frame.collect() for h in ref.px_headers(r.file_id, r.table_id, r.payload)]
    _assert_same(px.px_headers(frame).select("file_id", "table_id", "keyword", "value").collect(),
                 expected)
