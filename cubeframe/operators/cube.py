"""Cube queries: select members, roll them up and eliminate dimensions.

Elimination collapses a dimension without double counting a stored total:
when a table stores the total member ``T`` in a dimension, only those cells
are kept; otherwise the members are summed.  Which tables store totals and
which dimensions they use is a per-table *profile*.  It is computed from the
raw cells (the coordinates of current cells are exactly the distinct raw
coordinates) with a partial aggregate, so it needs no shuffle of the facts and
is one small row per table.

What elimination keeps depends on coordinates alone.  So these functions take
cells with all their loaded versions, drop what is not needed first and only
then shuffle the rest to pick each cell's latest version.  Current cells may be
passed as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeframe.functions.codes import glob_to_like
from cubeframe.sources.cells import DIMS, current_cells

TOTAL = "T"


def table_profile(cells: DataFrame) -> DataFrame:
    """Per table: which dimensions it uses and which store a total member.

    ``uses_<dim>`` is true when any cell has a non-null code in the dimension,
    ``total_<dim>`` when any cell has the code ``T``.
    """
    aggs = []
    for d in DIMS:
        aggs.append(F.coalesce(F.bool_or(F.col(d).isNotNull()), F.lit(False)).alias(f"uses_{d}"))
        aggs.append(F.coalesce(F.bool_or(F.col(d) == TOTAL), F.lit(False)).alias(f"total_{d}"))
    return cells.groupBy("table_id").agg(*aggs)


def _check_dims(dims: Iterable[str]) -> None:
    for d in dims:
        if d not in DIMS and d != "time":
            raise ValueError(f"unknown dimension: {d!r}; known are {', '.join((*DIMS, 'time'))}")


def without_double_counts(cells: DataFrame, profile: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Only the stored totals in each of ``dims`` whose table has them."""
    flags = profile.select("table_id", *[f"total_{d}" for d in dims])
    cond: Column = F.lit(True)
    for d in dims:
        cond = cond & (~F.col(f"total_{d}") | (F.col(d) == TOTAL))
    return cells.join(flags, "table_id").filter(cond).select(*cells.columns)


def eliminate(cells: DataFrame, profile: DataFrame, keep: Sequence[str] = (),
              strict: bool = False) -> DataFrame:
    """Collapse every dimension not in ``keep`` (time is always kept).

    Returns ``table_id, *keep, time, value``.  Sums skip nulls and are null
    when every part is null; with ``strict`` a sum is null when any part is.
    """
    _check_dims(keep)
    keep = [d for d in keep if d != "time"]
    kept = without_double_counts(cells, profile, [d for d in DIMS if d not in keep])
    return add_up(current_cells(kept), keep, strict)


def add_up(cells: DataFrame, keep: Sequence[str], strict: bool = False) -> DataFrame:
    """Sum all given cells to ``table_id, *keep, time, value``; see ``eliminate``."""
    total = F.sum("value")
    if strict:
        total = F.when(F.count_if(F.col("value").isNull()) == 0, total)
    return cells.groupBy("table_id", *keep, "time").agg(total.alias("value"))


def select_items(dim: str, codes: Sequence[str]) -> Column:
    """Keep listed member codes, compared exactly as strings."""
    _check_dims([dim])
    return F.col(dim).isin(sorted({str(c) for c in codes}))


def select_glob(dim: str, pattern: str) -> Column:
    """Keep member codes matching a wildcard pattern (* any run, ? one char)."""
    _check_dims([dim])
    return F.col(dim).like(glob_to_like(pattern))


def select_cells(cells: DataFrame, profile: DataFrame, selections: dict[str, Column]) -> DataFrame:
    """Apply per-dimension predicates, eliminate every other dimension.

    ``selections`` maps a dimension to a predicate built by ``select_items``
    or ``select_glob``; those dimensions are kept in the result.
    """
    _check_dims(selections)
    filtered = cells
    for pred in selections.values():
        filtered = filtered.filter(pred)
    return eliminate(filtered, profile, keep=list(selections))


def latest_periods(time_members: DataFrame, n: int) -> DataFrame:
    """The last ``n`` codes of each table's time member list (all if fewer).

    ``time_members`` has ``table_id, code, ordinal``; the pick depends only on
    the member list, never on the measure or other filters.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("table_id").orderBy(F.col("ordinal").desc())
    return (time_members.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= n).select("table_id", F.col("code").alias("time")))


def rollup_members(cells: DataFrame, profile: DataFrame, groupings: DataFrame,
                   grouping: str, dim: str) -> DataFrame:
    """Regroup the members of ``dim`` through a named grouping and sum them.

    Codes without a mapping drop out; every other dimension is eliminated.
    Returns ``table_id, group_code, group_label, group_ordinal, time, value``.
    Copies of a mapping row are removed before the join.
    """
    _check_dims([dim])
    mapping = (groupings.filter((F.col("grouping") == grouping) & (F.col("dim") == dim))
               .select(F.col("code").alias(dim), "group_code", "group_label", "group_ordinal")
               .dropDuplicates([dim]))
    kept = without_double_counts(cells.filter(F.col(dim).isNotNull()), profile, [d for d in DIMS if d != dim])
    return (current_cells(kept).join(mapping, dim)
            .groupBy("table_id", "group_code", "group_label", "group_ordinal", "time")
            .agg(F.sum("value").alias("value"))
            .select("table_id", "group_code", "group_label", "group_ordinal", "time", "value"))
