"""Explicit schemas of the raw input tables and a reader that applies them.

Reading with a declared schema keeps jobs independent of file-level schema
inference and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, TS, I = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "cube_cells": _schema(
        ("table_id", S), ("district", S), ("gender", S), ("age", S), ("origin", S),
        ("time", S), ("value", D), ("status", S), ("loaded_at", TS)),
    "cube_meta": _schema(("table_id", S), ("lang", S), ("fetched_at", TS), ("payload", S)),
    "jsonstat_replies": _schema(("reply_id", L), ("table_id", S), ("fetched_at", TS), ("payload", S)),
    "px_files": _schema(("file_id", L), ("table_id", S), ("payload", S)),
    "cube_replies": _schema(("reply_id", L), ("table_id", S), ("fetched_at", TS), ("payload", S)),
    "cube_px": _schema(("file_id", L), ("table_id", S), ("released_at", TS), ("payload", S)),
    "catalog_entries": _schema(
        ("table_ref", S), ("lang", S), ("title", S), ("path", S), ("type", S), ("published", TS)),
    "fetch_requests": _schema(
        ("request_id", L), ("requested_at", TS), ("table_ref", S), ("lang", S), ("selection", S)),
    "publications": _schema(("doc_id", L), ("name", S), ("text", S)),
    "member_groupings": _schema(
        ("grouping", S), ("dim", S), ("code", S), ("group_code", S), ("group_label", S),
        ("group_ordinal", I)),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from a folder of Parquet tables with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
