"""Stored tables and their removal."""

from __future__ import annotations

import os

import pytest

from cubeframe import session
from cubeframe.session import intermediate_tables, saved


def folder(df) -> str:
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_only_lasting_tables_outlive_their_block(spark):
    before = saved(spark.range(3), "a")
    with intermediate_tables(spark):
        with intermediate_tables(spark):
            inner, kept = saved(spark.range(4), "b"), saved(spark.range(5), "c", lasting=True)
            inner, kept_at = folder(inner), folder(kept)
        assert not os.path.exists(inner) and kept.count() == 5
        result = saved(kept.union(before.toDF("id")), "d", lasting=True)
    assert not os.path.exists(kept_at)
    assert (result.count(), before.count()) == (8, 3)


def test_tables_go_after_an_error_as_well(spark):
    with pytest.raises(ZeroDivisionError), intermediate_tables(spark):
        place = folder(saved(spark.range(2), "e"))
        1 / 0
    assert not os.path.exists(place)


def test_large_tables_are_shuffled_unsorted(spark, monkeypatch):
    """Shuffles to more than 200 tasks hold a scan task's rows in memory."""
    monkeypatch.setattr(session, "TASK_ROWS", 2)
    assert session.dealt(spark.range(800), "id").rdd.getNumPartitions() == 200
    monkeypatch.setattr(session, "MOST_ROWS", 3)
    assert session.dealt(spark.range(800), "id").rdd.getNumPartitions() == 267
