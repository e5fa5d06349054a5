"""Show member codes as labels in a chosen language.

Labels are looked up per table, language, dimension and code with left
joins, so a code without a label stays a code.  The member lists are one row
per member; Spark's adaptive execution broadcasts them when they are small and
falls back to a sort-merge join when a dimension is large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeframe.functions.codes import language_of_table


def unique_members(members: DataFrame) -> DataFrame:
    """One label per table, language, dimension and code (the first listed)."""
    return (members.groupBy("table_id", "lang", "dim", "code")
            .agg(F.min_by("label", "ordinal").alias("label")))


def label_columns(cells: DataFrame, members: DataFrame, dims: Sequence[str],
                  lang: Column | str, keep_codes: Sequence[str] = ()) -> DataFrame:
    """Replace each listed dimension column by its label in ``lang``.

    ``lang`` is a language code or a column holding one per row.  Columns in
    ``keep_codes`` are also returned as ``<dim>_code``.  Null codes stay null.
    """
    lang_col = F.lit(lang) if isinstance(lang, str) else lang
    out = cells.withColumn("_lang", lang_col)
    for d in keep_codes:
        out = out.withColumn(f"{d}_code", F.col(d))
    uniq = unique_members(members)
    for d in dims:
        lookup = (uniq.filter(F.col("dim") == d)
                  .select(F.col("table_id").alias("_t"), F.col("lang").alias("_l"),
                          F.col("code").alias("_c"), F.col("label").alias("_label")))
        cond = ((F.col("table_id") == F.col("_t")) & (F.col("_lang") == F.col("_l"))
                & (F.col(d) == F.col("_c")))
        out = (out.join(lookup, cond, "left")
               .withColumn(d, F.coalesce(F.col("_label"), F.col(d)))
               .drop("_t", "_l", "_c", "_label"))
    return out.drop("_lang")


def choose_language(table_id: Column, requested: str | None = None,
                    default: str = "en") -> Column:
    """Language by precedence: the argument, the table ID's third letter, the default."""
    if requested is not None:
        return F.lit(requested)
    return F.coalesce(language_of_table(table_id), F.lit(default))
