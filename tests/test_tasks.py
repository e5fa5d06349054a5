"""Tasks that sort or group rows keep their size when a table grows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cubeframe import session
from cubeframe.operators import audit, published
from cubeframe.plans import cells
from cubeframe.sources.cells import current_cells
from cubeframe.sources.jsonstat import jsonstat_cells
from cubeframe.sources.positions import cell_count, cell_rows
from cubeframe.sources.tables import SCHEMAS
from cubeframe.streaming import upsert

DAY = dt.datetime(2026, 1, 1)


@pytest.fixture()
def small_tasks(monkeypatch):
    """Tasks of about 20 rows, as if the tables were large."""
    monkeypatch.setattr(session, "TASK_ROWS", 20)


def tasks(df) -> int:
    """Tasks that return rows."""
    return df.select(F.spark_partition_id()).distinct().count()


def loads(spark):
    """400 cells, loaded twice with other values; totals are 1 or 2 and have one part."""
    rows = [("XXEST1", None, gender, str(age), None, "2020", 1.0 + load, None, DAY + dt.timedelta(days=load))
            for age in range(200) for gender in "MT" for load in range(2)]
    return spark.createDataFrame(rows, SCHEMAS["cube_cells"])


def test_revisions(spark, small_tasks):
    found = audit.cell_revisions(loads(spark))
    assert tasks(found) > 10 and found.count() == 400


def test_current_cells_and_stored_totals(spark, small_tasks):
    current = current_cells(loads(spark))
    assert tasks(current) > 10 and {row.value for row in current.collect()} == {2.0}
    assert audit.totals_check(current.withColumn("value", F.when(F.col("gender") == "T", 5.0).otherwise(F.col("value")))).count() == 200


def test_streamed_batches(spark, small_tasks, tmp_path):
    loads(spark).write.parquet(f"{tmp_path}/cube_cells.parquet")
    table = upsert.stream_upsert(spark, str(tmp_path), f"{tmp_path}/out")
    assert tasks(table) > 10 and table.count() == 400
    assert len(list((tmp_path / "out/changes/batch_id=0").glob("part-*"))) > 10


def test_extracts(spark, small_tasks, tmp_path):
    loads(spark).write.parquet(f"{tmp_path}/cube_cells.parquet")
    assert cells.extracts_union(spark, str(tmp_path), f"{tmp_path}/out").count() == 400
    assert len(list((tmp_path / "out").glob("dims=*/part-*"))) > 10


def test_extracts_are_shuffled_unsorted(spark, monkeypatch, tmp_path):
    """No more tasks write extracts than a shuffle can reach without sorting what it reads."""
    monkeypatch.setattr(session, "TASK_ROWS", 2)
    loads(spark).write.parquet(f"{tmp_path}/cube_cells.parquet")
    assert cells.extracts_union(spark, str(tmp_path), f"{tmp_path}/out").count() == 400
    assert max(int(file.name.split("-")[1]) for file in (tmp_path / "out").glob("dims=*/part-*")) < 200


def test_extracts_are_sorted_once(spark, monkeypatch, tmp_path):
    """A second sort would hold all rows of a task in memory beside the first."""
    plans, partition = [], DataFrameWriter.partitionBy

    def watched(writer, *columns):
        needed = writer._df.sortWithinPartitions(*columns)  # the order in which Spark writes partitioned files
        plans.append(needed._jdf.queryExecution().executedPlan().toString())
        return partition(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", watched)
    loads(spark).write.parquet(f"{tmp_path}/cube_cells.parquet")
    assert cells.extracts_union(spark, str(tmp_path), f"{tmp_path}/out").count() == 400
    assert [plan.count(" Sort [") for plan in plans] == [1]


def documents(spark, n: int = 60):
    """Decoded files of one cube with 10 cells each."""
    codes = "transform(sequence(0, 9), i -> string(i))"
    files = spark.range(n).selectExpr(
        "id AS file_id", "'XXEST1' AS table_id", "1 AS n_stub", "timestamp_seconds(id) AS moment",
        f"array(named_struct('dim', 'age', 'size', 10L, 'stride', 1L, 'codes', {codes}, 'labels', {codes})) AS dims",
        "transform(sequence(0, 9), i -> named_struct('pos', bigint(i), 'value', double(id))) AS entries")
    return files.localCheckpoint()  # else Spark takes what is equal in all files for constants and groups without it


def test_tables_of_files(spark, small_tasks):
    table = published.file_tables(documents(spark))
    assert tasks(table) > 10 and table.count() == 600


def test_assembled_cells(spark, small_tasks):
    files = documents(spark)
    parts = cell_rows(files, "file_id", "table_id", "moment").select(
        F.lit("px").alias("source"), F.col("file_id").alias("doc_id"), "table_id", "moment", "dims",
        F.array(F.concat(F.get("codes", F.lit(0)), F.lit("-"), F.col("file_id") % 30)).alias("codes"), "value")
    cubes = published.newest_cells(parts, cell_count(files))
    assert tasks(cubes) > 10 and cubes.count() == 300 and cubes.agg(F.min("value")).first()[0] == 30.0


def interpreted(df) -> bool:
    """Whether a lambda runs for the frame's rows; Spark doesn't compile those."""
    return "lambda" in df._jdf.queryExecution().optimizedPlan().toString()


def test_cells_of_replies_are_compiled(spark):
    found = jsonstat_cells(documents(spark).selectExpr("file_id AS reply_id", "table_id", "dims", "entries", "true AS ok"))
    assert not interpreted(found) and found.filter("code = label AND code = string(pos)").count() == 600


def test_reply_columns_are_compiled(spark):
    wide, names = published.dimension_columns(documents(spark), "file_id")
    assert names == ["age"] and not interpreted(wide) and wide.filter("age = string(pos)").count() == 600
