"""Publication jobs over the converted Markdown corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeframe.operators import documents as docs
from cubeframe.session import shared_folder
from cubeframe.sources.tables import read_table


def _publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "publications")


def slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII snake-case slug of every publication name."""
    return docs.doc_slugs(_publications(spark, tables_dir))


def media_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publications with image links made relative, slashed and pointing at PNG files."""
    return docs.doc_media_links(_publications(spark, tables_dir))


def header_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logo, title, subject and date from the top of each publication."""
    return docs.doc_header_fields(_publications(spark, tables_dir))


def stripped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication bodies without empty headings or header lines, cut at the end marker."""
    return docs.doc_strip(_publications(spark, tables_dir))


def front_matter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Front matter of each publication extended with title, slug and header fields."""
    return docs.doc_front_matter(_publications(spark, tables_dir))


def convert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole publication job: clean every document and write it with its slug.

    Writes ``<out_dir>/table`` with one row per document, so that documents
    with equal slugs stay apart, and ``<out_dir>/report`` listing documents
    without a date or a title.
    """
    out_dir = out_dir or shared_folder(spark, "publications", tables_dir)
    converted = docs.convert(_publications(spark, tables_dir))
    converted.write.mode("overwrite").parquet(f"{out_dir}/table")
    table = spark.read.parquet(f"{out_dir}/table")
    (table.filter(~F.col("has_title") | ~F.col("has_date"))
     .select("doc_id", "slug", "has_title", "has_date")
     .write.mode("overwrite").parquet(f"{out_dir}/report"))
    return table.select("doc_id", "slug", "text")
