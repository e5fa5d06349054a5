"""Corpus jobs over a folder of Parquet tables.

Each takes ``(spark, tables_dir)`` and runs one operator over a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeframe.llm import packing, pieces, token_blocks
from cubeframe.llm.class_model import score_texts
from cubeframe.llm.filter_audit import audit_orders, count_failures
from cubeframe.llm.licenses import find_licenses
from cubeframe.llm.neighbours import nearest
from cubeframe.llm.passages import shared_passages
from cubeframe.llm.repeated_bytes import remove_repeats
from cubeframe.llm.repetition import judge_repetition
from cubeframe.llm.simhash import near_duplicates
from cubeframe.llm.tokens import tokenizer_file
from cubeframe.llm.url_rules import judge_urls, rule_table
from cubeframe.session import shared_folder

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to strings of 50 bytes in earlier ones."""
    cut = remove_repeats(_table(spark, tables_dir, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, URL_RULES)).drop("url")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten neighbours of each hundredth embedding among all others."""
    return nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts of every document, and whether it is kept."""
    return judge_repetition(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files; place and checksum as read back."""
    folder = shared_folder(spark, "token-ids", tables_dir)
    token_blocks.write_token_ids(_table(spark, tables_dir, "documents"), folder, tokenizer_file(), end_id=1)
    return token_blocks.read_token_ids(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two best segmentations of every document into pieces, with a check
    that they decode to the text they came from."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    model = pieces.model_file()
    encoded = pieces.encode_pieces(docs, model, n=2)
    return pieces.decode_pieces(encoded, model).select(
        "doc_id", "rank", "score", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"), F.sha2("decoded", 256).alias("text_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    cut = packing.token_pieces(_table(spark, tables_dir, "documents"), tokenizer_file(), end_id=0)
    return packing.pack(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), place="place")


def shared_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and the earlier one that keeps passages of it, with
    the byte spans that the document loses."""
    found = shared_passages(_table(spark, tables_dir, "documents"))
    return found.groupBy("doc_id", "kept_in").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document by a class-based bigram model that
    learns from six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source in every order."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "source")
    labels = _table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != "")
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    judged = docs.select("doc_id", "text", "source", words.alias("words")).select(
        # Copies are told by a digest, so that the join with the labels moves no texts.
        "doc_id", F.sha2("text", 256).alias("text"), "source", (F.size("words") < 50).alias("few_words"),
        (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("repetitive"),
        (100 * capitals > 5 * F.length("text")).alias("capitals"), F.col("text").rlike("[#$%&*|]").alias("symbols"))
    counts = count_failures(
        judged.join(labels, "doc_id", "left"),
        {"A": F.col("few_words"), "B": F.col("repetitive"), "C": F.col("capitals"), "D": F.col("symbols")},
        part=F.col("source"), good=F.col("good"), toxic=F.col("toxic"), copies="E")
    return audit_orders(counts, "ABCDE")
