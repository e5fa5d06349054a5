"""The streaming upsert survives a stop and a restart and converges to the
batch table of current cells."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cubeframe.sources.cells import CELL_COLUMNS, current_cells
from cubeframe.sources.tables import SCHEMAS
from cubeframe.streaming import upsert

T0 = dt.datetime(2026, 1, 1)


def _batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["cube_cells"])


def test_stop_restart_and_late_rows(spark, scratch):
    source = os.path.join(scratch, "source")
    out = os.path.join(scratch, "out")
    day = dt.timedelta(days=1)
    # Made-up cells: a revision, a late older row, a tie and a bad period code.
    first = [("A", None, "M", "1", None, "2020", 1.0, None, T0),
             ("A", None, "K", "1", None, "2020", 2.0, None, T0),
             ("A", None, "K", "1", None, "20X0", 2.0, None, T0)]
    second = [("A", None, "M", "1", None, "2020", 5.0, "r", T0 + day),
              ("A", None, "K", "1", None, "2020", 7.0, None, T0)]
    third = [("A", None, "M", "1", None, "2020", 9.0, None, T0 - day),
             ("A", None, "M", "2", None, "2020", None, "..", T0)]
    _batch(spark, first).write.parquet(os.path.join(source, "part=1"))
    upsert.start_upsert(spark, source, out).awaitTermination()
    after_first = {(r.gender, r.age): r.value for r in upsert.read_current(spark, out).collect()}
    assert after_first == {("M", "1"): 1.0, ("K", "1"): 2.0}

    # Restart on the same checkpoint after new files arrive.
    _batch(spark, second).write.parquet(os.path.join(source, "part=2"))
    _batch(spark, third).write.parquet(os.path.join(source, "part=3"))
    upsert.start_upsert(spark, source, out, files_per_batch=1).awaitTermination()
    final = upsert.read_current(spark, out)
    everything = _batch(spark, first + second + third).filter(F.col("time") != "20X0")
    expected = sorted(map(tuple, current_cells(everything).select(*CELL_COLUMNS).collect()), key=repr)
    assert sorted(map(tuple, final.collect()), key=repr) == expected

    # A rerun with nothing new changes nothing and applies nothing twice.
    upsert.start_upsert(spark, source, out).awaitTermination()
    assert sorted(map(tuple, upsert.read_current(spark, out).collect()), key=repr) == expected
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert [r.time for r in quarantined.collect()] == ["20X0"]

    # Compaction folds the log into a snapshot; later batches still apply.
    upto = upsert.compact(spark, out)
    assert upto >= 0 and upsert.compact(spark, out) == upto
    assert sorted(map(tuple, upsert.read_current(spark, out).collect()), key=repr) == expected
    fourth = [("A", None, "K", "1", None, "2020", 8.0, None, T0 + 2 * day)]
    _batch(spark, fourth).write.parquet(os.path.join(source, "part=4"))
    upsert.start_upsert(spark, source, out).awaitTermination()
    everything = everything.unionByName(_batch(spark, fourth))
    expected = sorted(map(tuple, current_cells(everything).select(*CELL_COLUMNS).collect()), key=repr)
    assert sorted(map(tuple, upsert.read_current(spark, out).collect()), key=repr) == expected
