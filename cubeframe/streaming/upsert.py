"""Streaming upsert of raw cube cells into the current fact table.

Raw cells are read as a file stream.  Each micro-batch writes the latest version
of its own cells to the table's change log, under ``batch_id=<n>``, and rows
with a malformed period code to a quarantine folder.  No state is kept between
batches.  The source offsets are checkpointed, so a stopped query restarts where
it left off, and a replayed batch overwrites its own folders, so no row is lost
or applied twice.  Reading
the table takes the greatest version per cell over the log, which a late,
older row can never win; ``compact`` folds the log into snapshots so that a
read only merges the batches written since the newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeframe.functions.codes import is_period
from cubeframe.session import shared_folder
from cubeframe.sources.cells import CELL_COLUMNS, current_cells
from cubeframe.sources.tables import SCHEMAS, table_path


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        valid = F.coalesce(is_period(F.col("time")), F.lit(False))
        (current_cells(batch.filter(valid)).select(*CELL_COLUMNS)
         .write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id}"))
        (batch.filter(~valid).withColumn("reason", F.lit("bad_time"))
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}"))
    return write


def start_upsert(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None,
                 available_now: bool = True):
    """Start the upsert of ``source`` and return the streaming query.

    With ``available_now`` it stops by itself once every file present at start
    has been processed.
    """
    reader = spark.readStream.schema(SCHEMAS["cube_cells"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source.endswith(".parquet"):
        # A single-file table: stream it through a glob over its folder.
        folder, name = source.rsplit("/", 1)
        reader = reader.option("basePath", folder)
        source = f"{folder}/{name[0]}[{name[1]}]{name[2:]}"
    upsert = (reader.parquet(source).writeStream.foreachBatch(_write_batch(out_dir))
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    if available_now:
        upsert = upsert.trigger(availableNow=True)
    return upsert.start()


def _read_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # the folder has not been written yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return None


_LOG_SCHEMA = T.StructType([*SCHEMAS["cube_cells"].fields, T.StructField("batch_id", T.LongType())])
_SNAPSHOT_SCHEMA = T.StructType([*SCHEMAS["cube_cells"].fields, T.StructField("upto", T.LongType())])


def _latest_snapshot(spark: SparkSession, out_dir: str) -> tuple[DataFrame | None, int]:
    """The newest snapshot and the last batch it includes (-1 when none)."""
    snaps = _read_or_none(spark, f"{out_dir}/snapshots", _SNAPSHOT_SCHEMA)
    if snaps is None:
        return None, -1
    # The maximum of a partition column is answered from the folder listing.
    upto = snaps.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return snaps.filter(F.col("upto") == upto).drop("upto"), int(upto)


def read_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current table: per cell the greatest version over the newest
    snapshot and the change-log batches written after it."""
    snapshot, upto = _latest_snapshot(spark, out_dir)
    log = _read_or_none(spark, f"{out_dir}/changes", _LOG_SCHEMA)
    parts = []
    if snapshot is not None:
        parts.append(snapshot)
    if log is not None:
        parts.append(log.filter(F.col("batch_id") > upto).drop("batch_id"))
    if not parts:
        return spark.createDataFrame([], SCHEMAS["cube_cells"])
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return current_cells(rows).select(*CELL_COLUMNS)


def compact(spark: SparkSession, out_dir: str) -> int:
    """Fold the change log into a new snapshot ``snapshots/upto=<batch>``.

    The log grows with every micro-batch; after compaction a read takes the
    snapshot and only the batches written since.  Snapshots are written
    whole under a new folder, so a reader never sees a half-written one, and
    a rerun rewrites the same snapshot.  Returns the last batch included.
    """
    log = _read_or_none(spark, f"{out_dir}/changes", _LOG_SCHEMA)
    if log is None:
        return -1
    last = log.agg(F.max("batch_id")).first()[0]
    _, upto = _latest_snapshot(spark, out_dir)
    if last is None or int(last) <= upto:
        return upto
    table = read_current(spark, out_dir)
    table.write.mode("overwrite").parquet(f"{out_dir}/snapshots/upto={int(last)}")
    return int(last)


def stream_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the upsert stream over a folder's raw cells until caught up, then
    return the current table.

    With the same ``out_dir``, running again resumes from its checkpoint;
    without one, every run starts afresh in a new folder.  Both yield the same
    table.  Once caught up, the change log is compacted into a snapshot.
    """
    source = table_path(tables_dir, "cube_cells")
    out_dir = out_dir or shared_folder(spark, "stream_upsert", source)
    start_upsert(spark, source, out_dir).awaitTermination()
    compact(spark, out_dir)
    return read_current(spark, out_dir)


# Reference SQL (DuckDB dialect): the table the stream converges to.
STREAM_UPSERT_SQL = """
SELECT table_id, district, gender, age, origin, time, value, status, loaded_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY table_id, district, gender, age, origin, time
        ORDER BY loaded_at DESC, value DESC NULLS LAST, status DESC NULLS LAST) AS rn
      FROM cube_cells
      WHERE regexp_full_match(time, '[0-9]{4}(Q[1-4]|M(0[1-9]|1[0-2]))?'))
WHERE rn = 1
"""
