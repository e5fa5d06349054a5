"""Quality audits over cube cells: revisions, late loads, stored totals,
coverage, column types and the union of extracts.

Every audit is a hash aggregate or an equi-join on cell coordinates, so the
work spreads over the full coordinate key even when one cube or one district
holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeframe.functions.codes import period_end
from cubeframe.session import dealt
from cubeframe.sources.cells import CELL_KEY, DIMS

SECONDS_PER_DAY = 86_400


def cell_revisions(cells: DataFrame) -> DataFrame:
    """First and latest value of every cell loaded more than once with changes.

    Exact repeats count once.  A cell qualifies with at least two distinct
    ``(value, loaded_at)`` pairs and at least two distinct values (null is a
    value).  Ties in ``loaded_at`` take the greatest value, nulls last.

    Rows are hash-partitioned on the cell key once, over as many tasks as their
    number asks for; the distinct versions,
    the distinct pairs and the per-cell aggregate all group by supersets of
    that key, so they reuse the partitioning instead of shuffling again.
    Two distinct values are detected as ``min < max`` or a null beside a
    number, which needs no distinct count.
    """
    versions = (dealt(cells, *CELL_KEY)
                .select(*CELL_KEY, "value", "loaded_at", "status").distinct())
    pairs = versions.groupBy(*CELL_KEY, "value", "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    v = F.col("value")
    first = F.min(F.struct("loaded_at", v.isNull().alias("n"), (-v).alias("neg"), v.alias("v")))
    last = F.max(F.struct("loaded_at", v.alias("v")))
    agg = pairs.groupBy(*CELL_KEY).agg(
        first.alias("_first"), last.alias("_last"),
        F.sum("_n").alias("versions"), F.count(F.lit(1)).alias("_pairs"),
        (F.coalesce(F.min(v) < F.max(v), F.lit(False))
         | (F.bool_or(v.isNull()) & F.bool_or(v.isNotNull()))).alias("_changed"))
    return (agg.filter((F.col("_pairs") >= 2) & F.col("_changed"))
            .select(*CELL_KEY,
                    F.col("_first.v").alias("first_value"),
                    F.col("_first.loaded_at").alias("first_loaded_at"),
                    F.col("_last.v").alias("last_value"),
                    F.col("_last.loaded_at").alias("last_loaded_at"),
                    F.col("versions").cast("long"),
                    (F.col("_last.v") - F.col("_first.v")).alias("change")))


def late_cells(current: DataFrame, days: int = 150) -> DataFrame:
    """Current cells loaded more than ``days`` days after their period ended."""
    end = period_end(F.col("time"))
    lag_seconds = (F.unix_micros("loaded_at") - F.unix_micros("period_end")) / 1_000_000
    return (current.withColumn("period_end", end)
            .filter(F.col("period_end").isNotNull())
            .withColumn("_lag", lag_seconds)
            .filter(F.col("_lag") > days * SECONDS_PER_DAY)
            .select(*CELL_KEY, "period_end", "loaded_at",
                    F.floor(F.col("_lag") / SECONDS_PER_DAY).cast("long").alias("lag_days")))


TOTAL_DIMS = ("district", "gender", "origin")


def totals_check(current: DataFrame, total_dims: Sequence[str] = TOTAL_DIMS,
                 rel_tol: float = 1e-9) -> DataFrame:
    """Stored total cells that differ from the sum of their parts.

    For each dimension D, a total is a cell whose D is ``T``; its parts are the
    cells equal in every other coordinate whose D is another non-null code.
    Every cell is counted once for each D it uses, with ``T`` in place of its
    own code, so that a total and its parts meet in one group: one scan and one
    aggregate, whose partial sums are made before the shuffle.  A total is
    reported when it is null, a part is null, or the sum differs by more than
    ``rel_tol`` relative (missing parts count as 0).
    """
    uses = F.explode(F.filter(F.array(*[
        F.struct(F.lit(d).alias("dim"), *[(F.lit("T") if c == d else F.col(c)).alias(c) for c in DIMS],
                 (F.col(d) == "T").alias("is_total"))
        for d in total_dims]), lambda use: use["is_total"].isNotNull()))
    total, value = F.col("is_total"), F.col("value")
    sums = (current.select("table_id", "time", "value", uses.alias("_use"))
            .select("table_id", "time", "value", "_use.*")
            .groupBy("table_id", "dim", *DIMS, "time")
            .agg(F.bool_or(total).alias("_stored"),
                 F.max(F.when(total, value)).alias("total_value"),
                 F.sum(F.when(~total, value)).alias("parts_sum"),
                 F.count_if(~total).alias("n_parts"),
                 F.count_if(~total & value.isNull()).alias("n_null")))
    stored, parts = F.col("total_value"), F.coalesce("parts_sum", F.lit(0.0))
    differs = F.abs(stored - parts) > F.lit(rel_tol) * F.greatest(F.abs(stored), F.abs(parts))
    return sums.filter(F.col("_stored") & (stored.isNull() | (F.col("n_null") > 0) | differs)).drop("_stored")


def cell_coverage(cells: DataFrame, current: DataFrame) -> DataFrame:
    """Observed current cells against the cross product of observed members.

    Members per dimension come from an unpivot of the raw coordinates
    followed by a distinct (partially aggregated before the shuffle); the
    coordinates of current cells are exactly the distinct raw coordinates.
    """
    dims = [*DIMS, "time"]
    stacked = cells.select("table_id", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dim"), F.col(d).alias("code")) for d in dims])).alias("_m"))
    members = (stacked.select("table_id", "_m.dim", "_m.code")
               .filter(F.col("code").isNotNull()).distinct()
               .groupBy("table_id", "dim").count())
    possible = members.groupBy("table_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_dims"),
        F.aggregate(F.collect_list("count"), F.lit(1).cast("long"),
                    lambda acc, x: acc * x).alias("possible"))
    observed = current.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("observed"),
        F.count_if(F.col("status") == "..").alias("suppressed"),
        F.count_if(F.col("value").isNull()).alias("null_values"))
    return (observed.join(possible, "table_id")
            .select("table_id", "n_dims", "possible", "observed", "suppressed", "null_values",
                    (F.col("observed") / F.col("possible")).alias("density")))


LONG_PATTERN = r"^-?(0|[1-9][0-9]*)$"
DOUBLE_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$"


def infer_types(current: DataFrame, columns: Sequence[str] = (*DIMS, "time")) -> DataFrame:
    """Guess each column's type per table, as a fetched result is typed.

    ``''`` and ``'NA'`` count as null.  ``long`` when every value is an
    integer without a leading zero, ``double`` when every value is such a
    decimal number, else ``string``.  One pass: an unpivot and one aggregate
    of boolean ANDs per table and column.
    """
    stacked = current.select("table_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in columns])).alias("_c"))
    v = F.col("_c.v")
    missing = v.isNull() | v.isin("", "NA")
    agg = stacked.groupBy("table_id", F.col("_c.column").alias("column")).agg(
        F.bool_or(v.isNotNull()).alias("_present"),
        F.count_if(missing).alias("n_null"),
        F.bool_and(F.when(~missing, v.rlike(LONG_PATTERN))).alias("_long"),
        F.bool_and(F.when(~missing, v.rlike(DOUBLE_PATTERN))).alias("_double"))
    kind = (F.when(F.coalesce("_long", F.lit(True)), "long")
            .when(F.coalesce("_double", F.lit(True)), "double").otherwise("string"))
    return agg.filter("_present").select("table_id", "column", kind.alias("type"),
                                         F.col("n_null").cast("long"))


def union_extracts(extracts: Sequence[DataFrame], column_order: Sequence[str] | None = None) -> DataFrame:
    """Concatenate extracts by column name, keeping duplicates.

    Columns absent from an extract are null.  ``column_order`` fixes the
    order of the result's columns.
    """
    if not extracts:
        raise ValueError("no extracts to union")
    out = extracts[0]
    for e in extracts[1:]:
        out = out.unionByName(e, allowMissingColumns=True)
    if column_order is not None:
        out = out.select(*column_order)
    return out
