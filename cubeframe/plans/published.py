"""Jobs over what was published: saved replies and PX releases.

They rebuild cubes from many partial documents, turn documents into tables and
compare them with the facts as they stood when each document came out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeframe.operators import published as ops
from cubeframe.operators.query import Dimension, query_cube
from cubeframe.operators.selection import Top
from cubeframe.plans.ingest import readable
from cubeframe.session import saved, shared_folder
from cubeframe.sources.cells import DIMS, read_cells
from cubeframe.sources.jsonstat import decode_replies
from cubeframe.sources.positions import cell_count, cell_rows
from cubeframe.sources.px import decode_px
from cubeframe.sources.tables import read_table


def reply_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All saved replies as one typed table with a column per dimension.

    Ages show codes, which are numbers; periods stay text, as they mix years
    with quarters and months.  Unparsable replies go to
    ``<out_dir>/quarantine``, the table to ``<out_dir>/table``.
    """
    out_dir = out_dir or shared_folder(spark, "replies", tables_dir)
    replies = readable(decode_replies(read_table(spark, tables_dir, "jsonstat_replies")), f"{out_dir}/quarantine")
    wide, dims = ops.dimension_columns(replies, "reply_id", "table_id", by_code=["age"])
    table = ops.typed(wide, dims, text=["time"])
    ordered = [d for d in (*DIMS, "time") if d in dims] + [d for d in dims if d not in (*DIMS, "time")]
    table = table.select("reply_id", "table_id", "pos", *[F.col(f"`{d}`") for d in ordered], "value")
    table.write.mode("overwrite").parquet(f"{out_dir}/table")
    return spark.read.schema(table.schema).parquet(f"{out_dir}/table")


def published_cells(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, int]:
    """Cells of all replies and releases saved for the cubes: ``source, doc_id,
    table_id, moment, dims, codes, value``, and their number; unreadable
    documents go to ``<out_dir>/quarantine``."""
    replies = readable(decode_replies(read_table(spark, tables_dir, "cube_replies")), f"{out_dir}/quarantine/replies")
    releases = readable(decode_px(read_table(spark, tables_dir, "cube_px")), f"{out_dir}/quarantine/px")
    parts = [cell_rows(documents, key, "table_id", moment).select(
        F.lit(source).alias("source"), F.col(key).alias("doc_id"), "table_id", F.col(moment).alias("moment"),
        "dims", "codes", "value")
        for source, documents, key, moment in (("reply", replies, "reply_id", "fetched_at"), ("px", releases, "file_id", "released_at"))]
    return parts[0].unionByName(parts[1]), cell_count(replies) + cell_count(releases)


def assembled_cubes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every cube rebuilt from the documents saved for it, written to ``<out_dir>/cubes``."""
    out_dir = out_dir or shared_folder(spark, "assembled", tables_dir)
    cubes = ops.newest_cells(*published_cells(spark, tables_dir, out_dir))
    cubes.write.mode("overwrite").parquet(f"{out_dir}/cubes")
    return spark.read.schema(cubes.schema).parquet(f"{out_dir}/cubes")


def reconciled(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Published cells that differ from the facts as they stood at that moment.

    ``<out_dir>/documents`` counts the cells compared and those that differ per
    document.
    """
    out_dir = out_dir or shared_folder(spark, "reconciled", tables_dir)
    cells, _ = published_cells(spark, tables_dir, out_dir)
    coordinates = cells.select("source", "doc_id", "table_id", "moment", "value",
                               *[ops.code_of(d).alias(d) for d in (*DIMS, "time")])
    differs = ~F.col("published").eqNullSafe(F.col("expected"))
    compared = saved(ops.as_published(coordinates, read_cells(spark, tables_dir)).withColumn("differs", differs), "reconciled")
    (compared.groupBy("source", "doc_id").agg(F.count(F.lit(1)).alias("compared"), F.count_if("differs").alias("differing"))
     .write.mode("overwrite").parquet(f"{out_dir}/documents"))
    return compared.filter("differs").select("source", "doc_id", "table_id", *DIMS, "time", "published", "expected")


def px_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every PX file as a formatted table, written to ``<out_dir>/tables``."""
    out_dir = out_dir or shared_folder(spark, "px-tables", tables_dir)
    files = readable(decode_px(read_table(spark, tables_dir, "px_files")), f"{out_dir}/quarantine")
    tables = ops.file_tables(files)
    tables.write.mode("overwrite").parquet(f"{out_dir}/tables")
    return spark.read.schema(tables.schema).parquet(f"{out_dir}/tables")


def latest_of_largest_file(spark: SparkSession, tables_dir: str, periods: int = 3) -> DataFrame:
    """Query the PX file with the most cells by its own dimensions: its first
    stub dimension in the latest periods, the others eliminated.

    Members and labels come from the file itself.  The last heading dimension
    holds the periods.
    """
    decoded = decode_px(read_table(spark, tables_dir, "px_files"))
    chosen = decoded.filter("ok").orderBy(F.size("entries").desc(), "file_id").select("file_id", "dims.dim").first()
    if chosen is None or not chosen["dim"]:
        raise ValueError("no file has cells with dimensions")
    names = chosen["dim"]
    file = decode_px(read_table(spark, tables_dir, "px_files").filter(F.col("file_id") == chosen["file_id"]))
    cells = cell_rows(file, "file_id").select("value", *[ops.code_of(name).alias(name) for name in names])
    members = (file.select(F.explode("dims").alias("d")).select("d.dim", F.posexplode(F.arrays_zip("d.codes", "d.labels")).alias("ordinal", "m"))
               .select("dim", F.col("m.codes").alias("code"), F.col("m.labels").alias("label"), "ordinal"))
    dimensions = [Dimension(name, is_time=name == names[-1]) for name in names]
    return query_cube(cells, dimensions, members, {names[0]: "*", names[-1]: Top(periods)})
