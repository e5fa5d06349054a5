"""From raw documents to packed training sequences.

Stages run in order, each over what the one before kept: quality rules, near
duplicates, shared passages, packing.  Every stage takes the session, the
documents and the tables' folder; its result is written and read back before
the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeframe.llm.packing import pack, token_pieces
from cubeframe.llm.passages import remove_passages
from cubeframe.llm.repetition import judge_repetition
from cubeframe.llm.simhash import one_per_group
from cubeframe.llm.tokens import tokenizer_file
from cubeframe.session import saved


def drop_repetitive(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_repetition(docs).filter("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return one_per_group(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with
    nothing left go."""
    cut = remove_passages(docs).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048."""
    return pack(token_pieces(docs, tokenizer_file(), end_id=0), place="place")


STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("shared passages", cut_shared_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
