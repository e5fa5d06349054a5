"""The class model: exact counts and base scores, a proper distribution, and
better predictions than single words on texts that it has not seen."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cubeframe.llm import class_model
from cubeframe.llm.class_model import CLASSES, UNKNOWN, exchange, score_texts, transition_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, score string, train boolean"


def tokens(text):
    return [*WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or "")), None]


def two_languages(n: int, seed: int = 1):
    """Texts of nouns and verbs in turn, of one of two languages."""
    draw = random.Random(seed)
    words = {(lang, kind): [f"{lang}{kind}{i}" for i in range(200)] for lang in "xy" for kind in "nv"}
    return [(i, " ".join(draw.choice(words[lang, "nv"[k % 2]]) for k in range(60)), None, i % 5 != 0)
            for i in range(n) for lang in [draw.choice("xy")]]


@pytest.mark.parametrize("block", [500, 2_000_000])
def test_counts_and_base_score(spark, monkeypatch, block):
    monkeypatch.setattr(class_model, "BLOCK_TOKENS", block)
    monkeypatch.setattr(class_model, "BUCKET_WORDS", max(block // 10, 50))
    rows = [*two_languages(40), (100, None, None, True), (101, " \n", None, False), (None, "Xn1 ÉTÉ été xN1", None, True),
            (7, "never seen", None, False), (7, "never seen", None, None)]
    got = score_texts(spark.createDataFrame(rows, DOCS).repartition(3), F.col("train")).collect()
    counts = Counter(t for _, text, _, train in rows if train for t in tokens(text))
    total = sum(counts.values())
    want = Counter()
    for doc, text, _, _ in rows:
        found = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in found)
        want[doc, len(found), sum(counts[t] > 0 for t in found), total, round(base, 6)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_held_out_texts_are_predicted_better_than_by_single_words(spark):
    df = spark.createDataFrame(two_languages(600), DOCS)
    scores = score_texts(df, F.col("train")).join(df.filter("not train").select("doc_id"), "doc_id")
    row = scores.agg((F.sum("score") / F.sum("n_tokens")).alias("model"), (F.sum("base_score") / F.sum("n_tokens")).alias("base")).first()
    # One of 200 words of the right kind and language instead of one of 800.
    assert row["model"] > row["base"] + 0.5


def test_odd_training_sets(spark):
    df = spark.createDataFrame(two_languages(5), DOCS)
    nothing = score_texts(df, F.lit(False)).collect()
    assert {(r.n_known, r.train_tokens, r.base_score, r.score) for r in nothing} == {(0, 0, 0.0, 0.0)}
    assert score_texts(df.limit(0), F.col("train")).collect() == []
    blank = score_texts(df.withColumn("text", F.lit("")), F.lit(True)).collect()
    assert all(r.n_tokens == 1 and math.isfinite(r.score) for r in blank)


def test_probabilities_add_up():
    draw = np.random.default_rng(2)
    counts = draw.integers(1, 9, 300)
    classes = draw.integers(0, CLASSES, 300)
    table = np.zeros((CLASSES, CLASSES))
    np.add.at(table, (classes[draw.integers(0, 300, 300)], classes), counts)
    scores = transition_scores(table, np.bincount(classes, minlength=CLASSES), 0.4)
    for before in range(CLASSES + 1):
        known = (10 ** scores[before, classes] * (counts - 0.4)).sum()
        assert known + 10 ** scores[before, UNKNOWN] == pytest.approx(1)


def test_exchange_finds_words_that_follow_alike():
    draw = np.random.default_rng(4)
    kind = np.arange(90) % 3  # each kind follows the one before it
    follows = np.where((kind[:, None] + 1) % 3 == kind, draw.integers(1, 9, (90, 90)), 0)
    found = exchange(follows, 1 + np.arange(90) % (CLASSES - 1))
    assert all(len(set(kind[found == c])) <= 1 for c in set(found))
