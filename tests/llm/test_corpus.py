"""Corpus operators against plain-Python versions on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from cubeframe.llm import packing, pieces, token_blocks
from cubeframe.llm.components import components
from cubeframe.llm.licenses import NOTICES, find_licenses
from cubeframe.llm.neighbours import nearest
from cubeframe.llm.passages import link_similar, remove_passages, shared_passages
from cubeframe.llm.repeated_bytes import remove_repeats
from cubeframe.llm.repetition import judge_repetition, repeated_runs
from cubeframe.llm.simhash import byte_groups, fingerprint, links, near_duplicates, one_per_group
from cubeframe.llm.tokens import Encoder, crc32, tokenizer_file
from cubeframe.llm.url_rules import judge_urls, rule_table
from cubeframe.llm.words import byte_blocks, find_words
from cubeframe.session import shared_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(data_root, spark):
    return spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))


# Near duplicates

def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("", None, " \n", "One", "a b", "É x É x É x\fq", prose(1, 300)):
        words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text) == want


def test_every_agreeing_set_of_bytes_holds_a_listed_group():
    for distance in range(5):
        for agreeing in combinations(range(8), 8 - distance):
            assert any(set(g) <= set(agreeing) for g in byte_groups(distance))


def test_links_find_all_pairs_within_the_distance(spark):
    draw = random.Random(2)
    values = {0, -1, 1 << 62}
    for _ in range(60):
        value = draw.getrandbits(64)
        for flips in range(6):
            near = value
            for bit in draw.sample(range(64), flips):
                near ^= 1 << bit
            values.add(near - (1 << 64) if near >> 63 else near)
    got = {tuple(r) for r in links(spark.createDataFrame([(v,) for v in values], "f long")).collect()}
    assert got == {(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}


def test_components_of_chains_stars_and_repeats(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 3), (5, 5), (None, 4), (200, 201), (200, 201)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_group_copies_and_blank_texts(spark):
    text = prose(3, 400)
    rows = [(9, text), (4, text), (5, text.upper()), (6, None), (7, " "), (8, prose(4, 50)), (8, prose(4, 50))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", component string")
    got = sorted((r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect())
    assert got == [(4, 4), (5, 4), (6, 6), (7, 6), (8, 8), (8, 8), (9, 4)]
    assert sorted(r["doc_id"] for r in one_per_group(docs).collect()) == [4, 6, 8]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_every_group_keeps_one_row_also_without_keys(spark):
    rows = [(None, prose(20, 80)), (None, prose(21, 80)), (None, prose(21, 80)), (None, prose(22, 80)), (3, prose(22, 80)), (3, prose(22, 80))]
    kept = [tuple(r) for r in one_per_group(spark.createDataFrame(rows, DOCS).repartition(3)).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[1], rows[4]], key=str)


# Licenses

def test_licenses_are_found_wherever_they_stand(spark):
    rows = [(i, f"{prose(i, 37 * i)}\n{notice}. {prose(i + 50, 20)}") for i, notice in enumerate(NOTICES.values())]
    rows += [(50, prose(9, 500)), (51, None), (52, "the MIT License"), (53, "RELEASED under\nthe 'MIT' license!")]
    got = {(r["doc_id"], r["license"]) for r in find_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert got >= {(i, name) for i, name in enumerate(NOTICES)} | {(53, "MIT")}
    assert not {d for d, _ in got} & {50, 51, 52}


def test_every_copy_of_a_notice_is_found(spark):
    notice = NOTICES["BSD-3-Clause"]
    starts = {1: [20, 45], 2: [0, 21, 42], 3: [30], 4: [5, 60, 300]}
    rows = []
    for i, begins in starts.items():
        words = prose(500 + i, 400).split()
        for begin in begins:
            words[begin:begin + len(notice.split())] = notice.split()
        rows.append((i, " ".join(words)))
    got = sorted((r["doc_id"], r["first_word"], r["containment"]) for r in find_licenses(spark.createDataFrame(rows, DOCS)).collect())
    assert got == [(i, begin, 1.0) for i, begins in starts.items() for begin in begins]


# Repeated bytes

def without_repeats(rows, depth=50):
    first: dict[bytes, int] = {}
    texts = {d: (t or "").encode() for d, t in rows}
    for d, data in texts.items():
        for i in range(len(data) - depth + 1):
            first[data[i:i + depth]] = min(first.get(data[i:i + depth], d), d)
    out = {}
    for d, data in texts.items():
        gone = bytearray(len(data))
        for i in range(len(data) - depth + 1):
            if first[data[i:i + depth]] < d:
                gone[i:i + depth] = b"\1" * depth
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[d] = len(data), sum(gone), runs, bytes(x for x, g in zip(data, gone, strict=True) if not g)
    return out


def test_repeated_bytes_match_brute_force(spark):
    draw = random.Random(5)
    parts = ["".join(draw.choices("abcé ", k=n)) for n in (30, 49, 50, 51, 70, 200)] + ["a" * 130, "ab" * 60]
    rows = [(i, "".join(draw.choice([*parts, *(f"q{draw.random()}" for _ in range(8))]) for _ in range(draw.randint(0, 7)))) for i in range(90)]
    rows += [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in remove_repeats(docs).collect()} == without_repeats(rows)


# URL rules

def test_url_rules_follow_host_suffix_path_and_length(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    draw = random.Random(6)
    urls = [None, "", "x", "http://net", "HTTP://A.NET/?x", "a://b://net/", "http://a.example.net/en", "http://.net//"]
    urls += [f"h://{'.'.join(draw.choices(['example', 'net', 'com', 'org', 'a'], k=draw.randint(1, 4)))}"
             f"{'/'.join(['', *draw.choices(['en', 'de', 'fr', ''], k=draw.randint(0, 4))])}{draw.choice(['', '?q=/en/', '#/'])}" for _ in range(300)]

    def judge(url):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host, fits = host.lower(), []
        for rule, verdict in rules:
            own, _, folder = rule.partition("/")
            if (host == own or host.endswith("." + own)) and path.startswith("/" + folder):
                fits.append((len(rule), rule, verdict))
        return host, path, *(max(fits)[1:] if fits else (None, "allow"))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("verdict", F.lit("old"))
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rule_table(spark, rules)).collect()}
    assert got == {i: judge(u) for i, u in enumerate(urls)}


# Neighbours

def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    draw = np.random.default_rng(7)
    points = draw.standard_normal((6000, 24))
    points[100:140] = points[0]  # copies tie, the smaller ids win
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(7000, None), (7100, [0.0] * 24), (7200, [float("nan")] * 24), (7300, [None, 1.0])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, block_rows=3000).collect()
    hits = 0
    for q in range(0, 6000, 100):
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        score = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        score[q] = np.inf
        hits += len(set(np.argsort(score, kind="stable")[:10]) & {v for _, v, _ in own})
        assert [r for r, _, _ in own] == list(range(1, 11)) and all(abs(s - score[v]) < 1e-12 for _, v, s in own)
    assert hits >= 0.9 * 600
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 0] == list(range(100, 110))
    assert {r["query_id"] for r in found} == set(range(0, 6000, 100))


# Repetition

def test_longest_repeated_runs_match_brute_force():
    draw = random.Random(8)
    texts = ["", "a a a a a", "b b", "x"] + [" ".join(draw.choices("abcd", k=draw.randint(0, 40))) for _ in range(50)]
    for _, data, offsets in byte_blocks(pa.array(texts)):
        words = find_words(data, offsets)
        run = repeated_runs(words)
        for d, text in enumerate(texts):
            own = text.split()
            want = [max([k for j in range(len(own)) if j != i for k in range(1, len(own) - max(i, j) + 1)
                         if own[i:i + k] == own[j:j + k]], default=0) for i in range(len(own))]
            assert run[words.bounds[d]:words.bounds[d + 1]].tolist() == want


def test_repetition_counts_and_verdicts(spark):
    line = prose(1, 12)
    rows = [(1, prose(2, 200)), (2, None), (3, "## a\n\n## a\n ##\ta é"), (4, "\n".join([line] * 9)),
            (5, f"{prose(3, 120)} {prose(4, 60)} {prose(5, 120)} {prose(4, 60)}"), (6, prose(6, 49))]
    got = {r["doc_id"]: r for r in judge_repetition(spark.createDataFrame(rows, DOCS)).collect()}
    assert [got[i]["kept"] for i in range(1, 7)] == [True, False, False, False, False, False]
    assert [got[i]["base_failed"] for i in range(1, 7)] == [False, True, True, True, False, True]
    assert got[5]["longest_repeat"] == 60 and got[5]["n_repeat_words"] == 120
    assert tuple(got[3][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")) == (7, 10, 6, 1)


def test_texts_with_many_repeated_runs_are_rejected(spark):
    run = prose(23, 20)
    rows = [(n, " ".join(f"{run} {prose(600 + i, own)}" for i in range(2))) for n, own in ((1, 30), (2, 60))]
    got = {r["doc_id"]: (r["n_covered_words"] / r["n_words"], r["base_failed"], r["kept"])
           for r in judge_repetition(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: (0.4, False, False), 2: (0.25, False, True)}


# Tokens

def test_word_by_word_ids_equal_the_library(odd_docs):
    texts = ["", None, "It's, fine. <|endoftext|> <|ENDOFTEXT|>. x<|startoftext|>y ", "E\u0301cole a\u00a0b c \x0b\x0cq\x1cz ,. a,b. c..",
             "don't. 'Tis, 12,5. ΣΑΣ. İx. é. \u0301e", "A.\nB,\rC.\tD.\x0bE"] + [r["text"] for r in odd_docs.select("text").collect()]
    own = Encoder(tokenizer_file())
    for first, data, offsets in byte_blocks(pa.array(texts)):
        ids, bounds = own.encode(data, offsets)
        for d in range(len(offsets) - 1):
            want = own.tokenizer.encode(texts[first + d] or "", add_special_tokens=False).ids
            assert ids[bounds[d]:bounds[d + 1]].tolist() == want


def test_blocks_give_back_any_ids():
    draw = np.random.default_rng(9)
    for size in (0, 1, 511, 512, 513, 3000):
        ids = draw.integers(0, 50_000, size).astype(np.uint32)
        ids[::70] = 2**32 - 1
        assert (token_blocks.unpack(*token_blocks.pack(ids)) == ids).all()


def test_token_files_hold_all_documents_in_order(spark, odd_docs):
    folder = shared_folder(spark, "test-token-ids")
    token_blocks.write_token_ids(odd_docs, folder, tokenizer_file(), end_id=1)
    got = sorted(token_blocks.read_token_ids(spark, folder).collect(), key=lambda r: r["start"])
    assert len(got) == odd_docs.count()
    assert [r["doc_id"] for r in got] == sorted(r["doc_id"] for r in got)
    assert [r["start"] for r in got] == [0, *np.cumsum([len(r["ids"]) // 4 for r in got])[:-1]]
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    own = Encoder(tokenizer_file()).tokenizer
    for row in got[::25]:
        want = own.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == [*want, 1]


# Pieces

def test_segmentations_come_in_order_and_match_brute_force():
    lattice = pieces.Lattice(pieces.model_file())

    def every(text):
        if not text:
            yield 0.0, []
        for n in range(1, len(text) + 1):
            if text[:n] in lattice.pieces:
                i, value = lattice.pieces[text[:n]]
                yield from ((value + score, [i, *ids]) for score, ids in every(text[n:]))

    for text in (" there", " nation", "  a", " x,"):
        want = sorted((s for s, _ in every(text)), reverse=True)[:6]
        got = lattice.best(text, 6)
        assert [s for s, _ in got] == pytest.approx(want)
        assert all(b"".join(lattice.strings[i] for i in ids).decode() == text for _, ids in got)


def test_pieces_decode_to_their_text(spark, odd_docs):
    rows = [(-1, None), (-2, ""), (-3, " a  b\n\tc \u2581d 梦\u2603\U0001F600 "), (-4, "x")]
    docs = spark.createDataFrame(rows, DOCS).union(odd_docs.select("doc_id", "text").limit(200))
    model = pieces.model_file()
    got = pieces.decode_pieces(pieces.encode_pieces(docs, model, n=3), model).join(docs, "doc_id").collect()
    assert all(r["decoded"] == (r["text"] or "") for r in got)
    scores = {(r["doc_id"], r["rank"]): r["score"] for r in got}
    assert all(scores[d, r - 1] >= s for (d, r), s in scores.items() if r > 1)
    assert {r for d, r in scores if d == -3} == {1, 2, 3} and {r for d, r in scores if d == -1} == {1}


# Packing

def test_pieces_fill_sequences_without_gaps(spark, odd_docs):
    cut = packing.token_pieces(odd_docs, tokenizer_file(), end_id=0, capacity=256)
    rows = sorted(packing.pack(cut, 256).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    filled: dict[int, int] = {}
    for r in rows:
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 256 and len(filled) <= 1.01 * sum(filled.values()) / 256 + 1
    assert len({(r["doc_id"], r["piece"]) for r in rows}) == len(rows) == cut.count()
    assert crc32(np.array([1], np.uint32)) == 2583214201


def test_packing_equals_best_fit_one_by_one():
    draw = random.Random(10)
    for capacity in (7, 32, 100):
        lengths = sorted((draw.randint(1, capacity) for _ in range(400)), reverse=True)
        gaps: list[int] = []
        for length in lengths:
            fitting = [g for g in gaps if g >= length]
            gap = min(fitting) if fitting else capacity
            if fitting:
                gaps.remove(gap)
            gaps.append(gap - length)
        runs = packing.best_fit({n: lengths.count(n) for n in set(lengths)}, capacity)
        used = {sequence + k // share for (first, _, share, sequence, _), last in zip(runs, [*runs[1:, 0], 400], strict=True) for k in range(last - first)}
        assert len(used) == len(gaps)


def test_packing_refuses_lengths_that_cannot_fit(spark):
    with pytest.raises(ValueError, match="lengths"):
        packing.pack(spark.createDataFrame([(1, 9)], "doc_id long, length long"), capacity=8)


# Passages

def test_passages_inside_other_text_are_cut_from_later_documents(spark):
    passage, paragraph = prose(11, 55), prose(12, 45).split()
    edited = " ".join([*paragraph[:-1], "other"])
    rows = [(i, f"{prose(100 + i, 30 + i)} {passage} {prose(200 + i, 40)}\n{prose(300 + i, 60)}") for i in range(1, 9)]
    rows += [(20, " ".join(paragraph[:22])), (21, " ".join([*paragraph[:21], "other"])), (22, edited), (30, None), (31, ""), (32, prose(13, 400))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", begin string").repartition(4)
    found = shared_passages(docs).collect()
    assert {(r["doc_id"], r["kept_in"]) for r in found if r["doc_id"] < 20} == {(i, 1) for i in range(2, 9)}
    assert {r["doc_id"] for r in found} - set(range(2, 9)) == {21}
    after = {r["doc_id"]: r["text"] for r in remove_passages(docs).collect()}
    texts = dict(rows)
    assert len(after) == len(rows) and all(after[i] == texts[i] for i in (1, 20, 30, 31, 32))
    for i in range(2, 9):
        assert after[i] == f"{prose(100 + i, 30 + i)}  {prose(200 + i, 40)}\n{prose(300 + i, 60)}"


def test_edited_paragraphs_are_removed_whole(spark):
    paragraph = prose(14, 60).split()
    edited = " ".join([*paragraph[:39], "other", *paragraph[40:]])
    rows = [(1, " ".join(paragraph)), (2, f"{prose(15, 30)}\n{edited}\n{prose(16, 30)}")]
    after = {r["doc_id"]: r["text"] for r in remove_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert after == {1: rows[0][1], 2: f"{prose(15, 30)}\n\n{prose(16, 30)}"}


def test_short_lines_stay_only_in_their_first_document(spark):
    line, four = prose(17, 9), prose(18, 4)
    rows = [(i, f"{prose(400 + i, 12)}\n{line}\n{four}") for i in range(1, 6)] + [(6, prose(19, 5)), (7, prose(19, 5))]
    after = {r["doc_id"]: r["text"] for r in remove_passages(spark.createDataFrame(rows, DOCS).repartition(3)).collect()}
    assert after == {1: rows[0][1], 6: prose(19, 5), 7: ""} | {i: f"{prose(400 + i, 12)}\n\n{four}" for i in range(2, 6)}


def test_links_connect_what_all_similar_pairs_connect():
    draw = random.Random(6)
    for _ in range(30):
        bases = [draw.sample(range(1000), 30) for _ in range(3)]
        sets = [sorted({*draw.sample(draw.choice(bases), draw.randint(24, 30)), *draw.sample(range(1000), draw.randint(0, 2))}) for _ in range(40)]

        def groups(pairs):
            group = list(range(len(sets)))
            for a, b in pairs:
                group = [group[a] if g == group[b] else g for g in group]
            return {frozenset(i for i, g in enumerate(group) if g == h) for h in group}

        pairs = [(a, b) for a, b in combinations(range(len(sets)), 2)
                 if len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})]
        a, b = link_similar(np.concatenate(sets), np.array([len(s) for s in sets]), 0.8)
        assert len(a) < len(sets) and groups(zip(a, b, strict=True)) == groups(pairs)


# Extra columns

def test_extra_columns_keep_their_values_whatever_their_names(spark):
    """Columns named like those that the operators use inside come out as they went in."""
    extra = {name: f"own {name}" for name in (
        "_row row doc _doc spans _spans best _h _p _url _text text_ _rank _pid _off piece size place partition before "
        "key number id page").split()}
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"{text} {text}" if i == 3 else text, "http://a.net/x/", 5) for i in range(4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, url string, length int").withColumns(
        {name: F.lit(value) for name, value in extra.items()}).withColumn("a.b", F.lit("dot"))
    results = {
        "near duplicates": (one_per_group(df), 1), "passages": (remove_passages(df), 4), "repetition": (judge_repetition(df), 4),
        "packing": (packing.pack(df), 4), "url rules": (judge_urls(df, rule_table(spark, [("net/", "block")])), 4)}
    for name, (result, count) in results.items():
        got = result.collect()
        assert len(got) == count, name
        for row in got:
            assert {c: row[c] for c in extra} == extra and row["a.b"] == "dot", name
    assert remove_repeats(df).count() == 4
