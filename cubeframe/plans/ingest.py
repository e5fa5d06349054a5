"""Ingest jobs over saved API replies and PX files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeframe.session import saved, shared_folder
from cubeframe.sources import jsonstat, px
from cubeframe.sources.positions import cell_rows
from cubeframe.sources.tables import read_table


def jsonstat_long(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every saved JSON-stat reply into long cells; quarantine broken replies.

    Writes ``<out_dir>/cells`` and ``<out_dir>/quarantine`` and returns the
    cells read back.  Each reply is parsed once.
    """
    out_dir = out_dir or shared_folder(spark, "jsonstat", tables_dir)
    cells = jsonstat.jsonstat_cells(readable(
        jsonstat.decode_replies(read_table(spark, tables_dir, "jsonstat_replies")), f"{out_dir}/quarantine"))
    cells.write.mode("overwrite").parquet(f"{out_dir}/cells")
    return spark.read.schema(cells.schema).parquet(f"{out_dir}/cells")


def px_long(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the data block of every PX file into one row per cell.

    Files whose block does not fit their dimensions go to
    ``<out_dir>/quarantine``.
    """
    out_dir = out_dir or shared_folder(spark, "px", tables_dir)
    files = readable(px.decode_px(read_table(spark, tables_dir, "px_files")), f"{out_dir}/quarantine")
    return cell_rows(files, "file_id", "table_id")


def readable(decoded: DataFrame, quarantine: str) -> DataFrame:
    """Decoded documents that are ``ok``; the others are written to a folder.

    The documents are stored in between, so none is parsed twice.
    """
    stored = saved(decoded.withColumn("payload", F.when(~F.col("ok"), F.col("payload"))), "decoded")
    stored.filter("NOT ok").drop("ok", "dims", "entries").write.mode("overwrite").parquet(quarantine)
    return stored.filter("ok").drop("payload")


def jsonstat_member_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member lists of every saved JSON-stat reply."""
    return jsonstat.jsonstat_members(read_table(spark, tables_dir, "jsonstat_replies"))


def px_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword and value pairs of every PX file."""
    return px.px_headers(read_table(spark, tables_dir, "px_files"))
