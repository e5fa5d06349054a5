"""Query one cube, whatever its dimensions.

The cube's dimensions come from its metadata; its cells have a column for each
of them, named by code, and a ``value``.  Members are selected per dimension,
the other dimensions are eliminated without counting stored totals twice, and
labels are joined to the result, never to the cells.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeframe.functions.codes import glob_to_like
from cubeframe.operators.selection import Agg, All, Items, Pattern, Top, as_selection

TOTAL = "T"
ELIMINATE = ("all", "eliminable", "none")


@dataclass(frozen=True)
class Dimension:
    code: str
    text: str | None = None
    eliminable: bool = True
    is_time: bool = False


def column(name: str) -> Column:
    """A column by its exact name, which may hold dots and spaces."""
    return F.col(f"`{name.replace('`', '``')}`")


def _select(cells: DataFrame, dim: Dimension, selection, members: DataFrame, groupings: DataFrame | None) -> DataFrame:
    code = column(dim.code)
    if isinstance(selection, Items):
        return cells.filter(code.isin(sorted(set(selection.codes))))
    if isinstance(selection, Pattern):
        return cells.filter(code.like(glob_to_like(selection.pattern)))
    if isinstance(selection, All):
        return cells.filter(code.isNotNull())
    if isinstance(selection, Top):
        order = F.col("ordinal").desc() if dim.is_time else F.col("ordinal").asc()
        picked = members.filter(F.col("dim") == dim.code).orderBy(order).limit(selection.n).select(F.col("code").alias("picked"))
        return cells.join(picked, code == F.col("picked"), "left_semi")
    if groupings is None:
        raise ValueError(f"a grouping is selected for {dim.code!r}, but no groupings are given")
    mapping = (groupings.filter((F.col("grouping") == selection.grouping) & (F.col("dim") == dim.code)
                                & F.col("group_code").isin(list(selection.values)))
               .select(F.col("code").alias("grouped"), "group_code").dropDuplicates(["grouped"]))
    return (cells.join(mapping, code == F.col("grouped")).withColumn(dim.code, F.col("group_code"))
            .drop("grouped", "group_code"))


def _chosen(names: Sequence[str], option: bool | Collection[str]) -> set[str]:
    return (set(names) if option else set()) if isinstance(option, bool) else set(option)


def query_cube(cells: DataFrame, dimensions: Sequence[Dimension], members: DataFrame, selections: Mapping[str, object],
               groupings: DataFrame | None = None, eliminate: str = "all", col_code: bool | Collection[str] = False,
               val_code: bool | Collection[str] = False) -> DataFrame:
    """The selected cells as a long table, a column per dimension and ``value``.

    ``cells`` holds one version of each cell; ``members`` has ``dim, code,
    label, ordinal`` in one language.  ``selections`` maps dimension codes to
    selections (see ``cubeframe.operators.selection``); one of a dimension that
    is not in ``dimensions`` is an error.

    Time dimensions stay.  Of the others that are not selected, ``eliminate``
    collapses ``"all"``, only the ``"eliminable"`` ones, or ``"none"``; what is
    not collapsed comes back in full.  A dimension in which the cube stores the
    total ``T`` is collapsed to that, others are summed.  Sums skip nulls and
    are null if all parts are.

    Columns are named by the dimensions' texts and show labels; ``col_code``
    and ``val_code`` (all, or the dimensions listed) give codes instead.
    """
    if eliminate not in ELIMINATE:
        raise ValueError(f"eliminate must be one of {', '.join(ELIMINATE)}")
    unknown = sorted(set(selections) - {d.code for d in dimensions})
    if unknown:
        raise ValueError(f"unknown dimension {unknown[0]!r}; known are {', '.join(d.code for d in dimensions)}")
    kept = [d for d in dimensions if d.code in selections or d.is_time or eliminate == "none"
            or (eliminate == "eliminable" and not d.eliminable)]
    gone = [d for d in dimensions if d not in kept]
    selected = {code: as_selection(value) for code, value in selections.items()}
    picked = cells
    if gone:
        # One row: which of the dimensions to collapse store a total.
        stored = cells.agg(*[F.max(column(d.code) == TOTAL) for d in gone]).first()
        for dim, total in zip(gone, stored, strict=True):
            if total:
                picked = picked.filter(column(dim.code) == TOTAL)
    for dim in kept:
        if dim.code in selected:
            picked = _select(picked, dim, selected[dim.code], members, groupings)
    result = picked.groupBy(*[column(d.code) for d in kept]).agg(F.sum("value").alias("value"))
    codes, named = _chosen([d.code for d in kept], val_code), _chosen([d.code for d in kept], col_code)
    shown = []
    for i, dim in enumerate(kept):
        value = column(dim.code)
        if dim.code not in codes and not isinstance(selected.get(dim.code), Agg):
            labels = (members.filter(F.col("dim") == dim.code).groupBy(F.col("code").alias(f"_code{i}"))
                      .agg(F.min_by("label", "ordinal").alias(f"_label{i}")))
            result = result.join(labels, value == F.col(f"_code{i}"), "left")
            value = F.coalesce(F.col(f"_label{i}"), value)
        shown.append(value.alias(dim.code if dim.code in named else dim.text or dim.code))
    return result.select(*shown, "value")
