"""The filter audit against filters that run one after the other on made-up rows."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from cubeframe.llm.filter_audit import audit_orders, count_failures, survivors
from cubeframe.llm.queries import filter_orders

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_survivors_of_every_subset():
    cells = np.random.default_rng(5).integers(0, 9, (16, 2))
    states = survivors(cells)
    for subset in range(16):
        assert states[subset].tolist() == cells[[m for m in range(16) if not m & subset]].sum(0).tolist()


def plain_audit(docs, good, toxic):
    """Run all orders over all documents."""
    first: dict[str, int] = {}
    for doc, text, _ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", doc)

    def fails(doc, text):
        text = text or ""
        words = WORD.findall(text)
        return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": re.search("[#$%&*|]", text) is not None, "E": first[text] < doc}

    parts: dict[str, list] = {}
    for doc, text, source in docs:
        parts.setdefault(source or "", []).append((doc, fails(doc, text)))
    rows, shapley = {}, {}
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [d for d, failed in left if failed[name]]
                left = [m for m in left if not m[1][name]]
                failing = sum(failed[name] for _, failed in members)
                alone = sum(failed[name] and sum(failed.values()) == 1 for _, failed in members)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), alone, len(good & set(gone)), len(toxic & set(gone))]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    return {(*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_every_order_gives_what_running_the_filters_gives(spark, tmp_path):
    draw = random.Random(3)
    texts = [None, "", "A b", "x " * 60, "x " * 60, "SHOUT " * 55] + [
        " ".join(draw.choices("ab cd ef gh #i JK lm no pq rs tu".split(), k=draw.randint(30, 70))) for _ in range(20)] + [
        " ".join(f"w{i}" for i in range(draw.randint(45, 60))) for _ in range(25)]
    docs = [(i, draw.choice(texts), draw.choice(["web", "web", "books", None, ""])) for i in range(120)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 150, 2)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = [tuple(r) for r in filter_orders(spark, str(tmp_path)).collect()]
    want = plain_audit(docs, {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1})
    assert len(got) == len(set(got)) == 3 * 120 * 5
    assert set(got) == want


def test_counts_take_odd_rows(spark):
    """Null and repeated keys, clashing names, and an empty table."""
    docs = spark.createDataFrame(
        [(None, "a", 1), (2, "a", 1), (2, "a", 1), (None, None, None), (None, "", None)],
        "doc_id long, text string, mask int")
    flags = {"part": F.lit("p"), "good": F.lit(None).cast("boolean"), "toxic": F.col("mask") == 1}
    counts = count_failures(docs, {"X": F.col("mask") == 1}, copies="copy", **flags)
    assert {tuple(r) for r in counts.collect()} == {("p", 1, 1, 0, 1), ("p", 3, 2, 0, 2), ("p", 0, 1, 0, 0), ("p", 2, 1, 0, 0)}
    without = count_failures(docs, {"X": F.col("mask") == 1}, **flags)
    assert {tuple(r) for r in without.collect()} == {("p", 1, 3, 0, 3), ("p", 0, 2, 0, 0)}
    nothing = count_failures(docs.limit(0), {"X": F.lit(True)}, **flags)
    assert audit_orders(nothing, "X").collect() == []
