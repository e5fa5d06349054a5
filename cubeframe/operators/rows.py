"""Row order for publication tables: global row numbers, runs and flags.

A window with ``orderBy`` but no ``partitionBy`` runs in a single task.  Here
rows are numbered at scale instead: a range shuffle sorts them across many
partitions, the sorted rows are stored with their partition and place, and a
running sum over the stored partitions' row counts (one row per partition, a
proven bound) gives each partition its offset.  Runs of equal consecutive
labels are found in blocks of numbered rows and joined across their edges, so
no single group or label has to sit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubeframe.session import saved

_ID_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits
#: Numbered rows that one task scans for runs.
BLOCK = 1 << 20


def _sort_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "row_no",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based global row number in the given order.

    The sorted rows are written once, and both the rows and the counts come
    from those files.  Computing them from the sorted frame twice would not
    do: a range shuffle draws its boundaries from a sample, and two shuffles
    of one frame can cut it at different rows.
    """
    cols = _sort_cols(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = saved(
        df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
        .withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}),
        "numbered")
    counts = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    numbered = stored.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ID_BITS)
    return numbered.withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("long")).drop("_pid", "_mid", "_off")


def number_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str],
                  name: str = "point", size_name: str | None = None) -> DataFrame:
    """1-based position within each group, computed without a per-group window.

    Rows are numbered globally in (groups, order); a group's first global
    number comes from an aggregate joined back on the group key.
    """
    numbered = number_rows(df, [*groups, *order], name="_g")
    firsts = (numbered.groupBy(*groups)
              .agg(F.min("_g").alias("_first"), F.count(F.lit(1)).alias("_size"))
              .select(*[F.col(g).alias(f"_k_{g}") for g in groups], "_first", "_size"))
    cond = [F.col(g).eqNullSafe(F.col(f"_k_{g}")) for g in groups]
    out = numbered.join(firsts, cond).drop(*[f"_k_{g}" for g in groups])
    out = out.withColumn(name, (F.col("_g") - F.col("_first") + 1).cast("int"))
    if size_name:
        out = out.withColumn(size_name, F.col("_size").cast("int"))
    return out.drop("_g", "_first", "_size")


def mark_last(numbered: DataFrame, row_no: str = "row_no", name: str = "is_last") -> DataFrame:
    """True on the row with the greatest row number only (no row follows it)."""
    following = numbered.select((F.col(row_no) - 1).alias("_prev_of"))
    return (numbered.join(following, F.col(row_no) == F.col("_prev_of"), "left")
            .withColumn(name, F.col("_prev_of").isNull()).drop("_prev_of"))


def runs(numbered: DataFrame, label: str, row_no: str = "row_no") -> DataFrame:
    """Runs of equal consecutive labels as ``(label, start, end)``.

    Null and blank labels form no run, but they keep their positions and
    break the runs around them.  Rows are scanned in blocks of ``BLOCK``; only
    the runs that touch a block's first or last row, two a block at most, meet
    those of the neighbouring blocks, so a run may span many blocks.
    """
    rows = numbered.select(F.col(row_no).alias("r"), F.col(label).alias("label")).withColumn("block", F.expr(f"r div {BLOCK}"))
    scan = Window.partitionBy("block").orderBy("r")
    fresh = ~F.col("label").eqNullSafe(F.lag("label").over(scan))
    inside = (rows.withColumn("fresh", fresh.cast("long")).withColumn("run", F.sum("fresh").over(scan))
              .filter(F.trim("label") != "").groupBy("block", "run")
              .agg(F.first("label").alias("label"), F.min("r").alias("start"), F.max("r").alias("end")))
    edge = (F.col("start") % BLOCK == 0) | (F.col("end") % BLOCK == BLOCK - 1)
    along = Window.orderBy("start")
    goes_on = (F.lag("end").over(along) + 1 == F.col("start")) & (F.lag("label").over(along) == F.col("label"))
    joined = (inside.filter(edge).withColumn("fresh", (~F.coalesce(goes_on, F.lit(False))).cast("long"))
              .withColumn("run", F.sum("fresh").over(along)).groupBy("run")
              .agg(F.first("label").alias("label"), F.min("start").alias("start"), F.max("end").alias("end")))
    found = inside.filter(~edge).select("label", "start", "end").unionByName(joined.select("label", "start", "end"))
    return found.select(F.col("label").alias(label), F.col("start").cast("long"), F.col("end").cast("long"))


def flag_rows(numbered: DataFrame, first_col: str, positions: Sequence[int] = (),
              values: Sequence[str] = (), predicate: Column | None = None,
              row_no: str = "row_no") -> DataFrame:
    """Mark rows by 1-based position, by first-column value and by a predicate.

    A null predicate result counts as false; a predicate that is not boolean
    is an error.
    """
    out = numbered.withColumn("by_position", F.col(row_no).isin(list(positions)))
    out = out.withColumn("by_value", F.coalesce(F.col(first_col).isin(list(values)), F.lit(False)))
    if predicate is not None:
        kind = out.select(predicate.alias("_p")).schema["_p"].dataType.typeName()
        if kind != "boolean":
            raise TypeError(f"row predicate must be boolean, got {kind}")
        out = out.withColumn("by_predicate", F.coalesce(predicate, F.lit(False)))
    else:
        out = out.withColumn("by_predicate", F.lit(False))
    return out
