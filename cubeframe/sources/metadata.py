"""Saved metadata replies: validation, latest valid reply, dimensions, members.

A reply is the office's JSON metadata: ``{"title", "variables": [{"code",
"text", "elimination", "time", "values", "valueTexts"}]}``.  Replies are
parsed once into a VARIANT, which keeps the JSON type of each flag: the
eliminable flag may be a boolean, a string such as ``"Yes"`` or the number 1,
and only the first two can mean true.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VARIABLE_TYPE = (
    "array<struct<code string, text string, elimination variant, time variant, "
    "values array<string>, valueTexts array<string>>>"
)


def _parsed(meta: DataFrame) -> DataFrame:
    return meta.withColumn("_doc", F.expr("try_parse_json(payload)"))


def _validity(meta: DataFrame) -> DataFrame:
    doc = F.col("_doc")
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    has_title = F.expr("try_variant_get(_doc, '$.title') IS NOT NULL")
    has_variables = F.coalesce(
        F.expr("schema_of_variant(try_variant_get(_doc, '$.variables'))").startswith("ARRAY"),
        F.lit(False))
    reason = (F.when(~is_object, F.lit("unparsable"))
              .when(~has_title, F.lit("no_title"))
              .when(~has_variables, F.lit("no_variables")))
    return meta.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def checked_replies(meta: DataFrame) -> DataFrame:
    """Every reply with its columns plus ``valid`` and ``reason``.

    Valid replies are JSON objects with a ``title`` key (any value) and a
    ``variables`` array.  Reasons: ``unparsable``, ``no_title``, ``no_variables``.
    """
    return _validity(_parsed(meta)).drop("_doc")


def validate_metadata(meta: DataFrame) -> DataFrame:
    """One row per reply: ``table_id, lang, fetched_at, valid, reason``."""
    return checked_replies(meta).select("table_id", "lang", "fetched_at", "valid", "reason")


def latest_valid_replies(meta: DataFrame) -> DataFrame:
    """The latest valid reply per (table_id, lang); ties keep the greatest payload.

    Returns ``table_id, lang, fetched_at, payload, title, variables``.
    """
    valid = _validity(_parsed(meta)).filter("valid")
    latest = (valid.groupBy("table_id", "lang")
              .agg(F.max(F.struct("fetched_at", "payload")).alias("_r"))
              .select("table_id", "lang", "_r.fetched_at", "_r.payload"))
    doc = F.expr("try_parse_json(payload)")
    return (latest.withColumn("_doc", doc)
            .withColumn("title", F.expr("try_variant_get(_doc, '$.title', 'string')"))
            .withColumn("variables", F.expr(f"try_variant_get(_doc, '$.variables', '{VARIABLE_TYPE}')"))
            .drop("_doc"))


def _flag_true(flag: str) -> F.Column:
    kind = F.schema_of_variant(F.col(flag))
    as_bool = F.expr(f"try_variant_get({flag}, '$', 'boolean')")
    as_text = F.lower(F.trim(F.expr(f"try_variant_get({flag}, '$', 'string')")))
    return F.coalesce(
        F.when(kind == "BOOLEAN", as_bool)
        .when(kind == "STRING", as_text.isin("true", "yes", "1")),
        F.lit(False))


def describe_dimensions(replies: DataFrame) -> DataFrame:
    """One row per table, language and dimension of the latest valid replies.

    ``eliminable`` is JSON true or a string that trimmed and lower-cased is
    true, yes or 1; ``is_time`` only JSON true.  ``codes`` and ``labels`` keep
    the reply's order; ``position`` is the 1-based place in ``variables``.
    """
    exploded = replies.select("table_id", "lang", "title",
                              F.posexplode("variables").alias("_pos", "v"))
    return exploded.select(
        "table_id", "lang", "title",
        F.col("v.code").alias("dim"), F.col("v.text").alias("dim_text"),
        (F.col("_pos") + 1).cast("int").alias("position"),
        _flag_true("v.elimination").alias("eliminable"),
        F.coalesce(F.when(F.schema_of_variant("v.time") == "BOOLEAN",
                          F.expr("try_variant_get(v.time, '$', 'boolean')")), F.lit(False)).alias("is_time"),
        F.col("v.values").alias("codes"), F.col("v.valueTexts").alias("labels"))


def metadata_members(replies: DataFrame) -> DataFrame:
    """One row per table, language, dimension and member of the latest valid replies.

    ``ordinal`` is the 1-based place in ``values``; ``label`` the entry at the
    same place in ``valueTexts`` (null when that list is shorter).
    """
    dims = describe_dimensions(replies)
    exploded = dims.select("table_id", "lang", "dim", "dim_text", "position", "labels",
                           F.posexplode("codes").alias("_i", "code"))
    return exploded.select(
        "table_id", "lang", "dim", "dim_text", "position", "code",
        F.try_element_at("labels", (F.col("_i") + 1).cast("int")).alias("label"),
        (F.col("_i") + 1).cast("long").alias("ordinal"))


def name_columns(dims: DataFrame, code_dims: list[str]) -> DataFrame:
    """Column name per dimension: the code for listed dimensions, else the text.

    ``clash`` marks dimensions of one table and language that would share a
    column name.
    """
    from pyspark.sql import Window

    named = dims.select("table_id", "lang", "dim", "position",
                        F.when(F.col("dim").isin(code_dims), F.col("dim"))
                        .otherwise(F.col("dim_text")).alias("column"))
    w = Window.partitionBy("table_id", "lang", "column")
    return named.withColumn("clash", F.count(F.lit(1)).over(w) > 1)


# Reference SQL (DuckDB dialect): the latest valid metadata reply per table and
# language, its variables and its members, as common table expressions.
LATEST_META_CTE = """
latest_meta AS (
  SELECT table_id, lang, fetched_at, payload
  FROM (SELECT *, row_number() OVER (
          PARTITION BY table_id, lang ORDER BY fetched_at DESC, payload DESC) AS rn
        FROM cube_meta
        WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
          AND json_exists(payload, '$.title')
          AND coalesce(json_type(payload, '$.variables') = 'ARRAY', false))
  WHERE rn = 1),
meta_vars AS (
  SELECT table_id, lang, payload ->> '$.title' AS title, i + 1 AS position,
         json_extract(payload, '$.variables[' || i || ']') AS v
  FROM (SELECT *, unnest(range(CAST(json_array_length(payload, '$.variables') AS BIGINT))) AS i
        FROM latest_meta)),
meta_dims AS (
  SELECT table_id, lang, title, v ->> '$.code' AS dim, v ->> '$.text' AS dim_text,
         CAST(position AS INTEGER) AS position,
         CASE json_type(v, '$.elimination')
           WHEN 'BOOLEAN' THEN (v ->> '$.elimination') = 'true'
           WHEN 'VARCHAR' THEN lower(trim(v ->> '$.elimination')) IN ('true', 'yes', '1')
           ELSE false END AS eliminable,
         coalesce(json_type(v, '$.time') = 'BOOLEAN' AND (v ->> '$.time') = 'true', false) AS is_time,
         CASE WHEN json_type(v, '$.values') = 'ARRAY'
              THEN json_extract_string(v, '$.values[*]') END AS codes,
         CASE WHEN json_type(v, '$.valueTexts') = 'ARRAY'
              THEN json_extract_string(v, '$.valueTexts[*]') END AS labels
  FROM meta_vars),
meta_members AS (
  SELECT table_id, lang, dim, dim_text, position, codes[k] AS code, labels[k] AS label,
         CAST(k AS BIGINT) AS ordinal
  FROM (SELECT *, unnest(range(1, len(codes) + 1)) AS k FROM meta_dims WHERE codes IS NOT NULL)),
meta_labels AS (
  SELECT table_id, lang, dim, code, label
  FROM (SELECT *, row_number() OVER (PARTITION BY table_id, lang, dim, code ORDER BY ordinal) AS rn
        FROM meta_members)
  WHERE rn = 1)"""
