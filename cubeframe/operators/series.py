"""Chart-ready series: split, classify, mirror, stack, highlight and label.

Each operator ends in a DataFrame that any charting tool can draw.  Stacks
are windows partitioned by x and sign, so a partition holds one row per
series at that x; positions within a series come from the scalable numbering
in ``cubeframe.operators.rows``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubeframe.operators.rows import number_within

# Group labels a population pyramid recognises, case-sensitive.
MALE_LABELS = ("M", "Mænd", "Maend", "Mand", "Men", "Male", "Angutit", "Angut")
FEMALE_LABELS = ("K", "Kvinder", "Kvinde", "Women", "Woman", "Female", "F", "Arnat", "Arnaq")


def series_split(df: DataFrame, x: str, y: Column | str = "value", group: str | None = None) -> DataFrame:
    """Split a long table into ordered ``(x, y)`` series per group.

    Returns ``series, x, y, point, n_points``; ``point`` is the 1-based place
    of x within its series by x ascending.  Null y is kept.
    """
    ycol = F.col(y) if isinstance(y, str) else y
    series = F.col(group) if group else F.lit("")
    base = df.select(series.alias("series"), F.col(x).alias("x"), ycol.alias("y"))
    return number_within(base, ["series"], ["x"], name="point", size_name="n_points").select(
        "series", "x", "y", "point", "n_points")


def profile_axis(df: DataFrame, series: str, x: str) -> DataFrame:
    """Classify each series' x axis: line, column or scatter (first rule wins).

    x is read as a whole number when every code is four digits, else as text.
    ``line``: dates or timestamps, or whole numbers with more than 10 distinct
    values; ``column``: text, or numbers with at most 12; else ``scatter``.
    Null counts as a value.
    """
    xtype = dict(df.dtypes)[x]
    numeric_rule = F.col(x).rlike(r"^[0-9]{4}$")
    agg = df.groupBy(series).agg(
        F.bool_and(F.coalesce(numeric_rule, F.lit(True))).alias("_num")
        if xtype == "string" else F.lit(True).alias("_num"),
        (F.count_distinct(x) + F.max(F.when(F.col(x).isNull(), 1).otherwise(0))).alias("n_distinct"))
    if xtype in ("date", "timestamp", "timestamp_ntz"):
        kind = F.lit("line")
        x_type = F.lit(xtype)
    else:
        is_num = F.col("_num")
        x_type = F.when(is_num, F.lit("long")).otherwise(F.lit("string"))
        kind = (F.when(is_num & (F.col("n_distinct") > 10), "line")
                .when(~is_num | (F.col("n_distinct") <= 12), "column").otherwise("scatter"))
    return agg.select(series, x_type.alias("x_type"), F.col("n_distinct").cast("long"), kind.alias("kind"))


def negative_audit(df: DataFrame, group: str, y: str = "value") -> DataFrame:
    """Negative and null measures per group, before any mirroring."""
    v = F.col(y)
    return df.groupBy(group).agg(
        F.count_if(v < 0).alias("n_negative"), F.count_if(v.isNull()).alias("n_null"),
        F.min(v).alias("min_value")).withColumn("has_negative", F.col("n_negative") > 0)


def group_values(df: DataFrame, group: str, order: str | None = None, given: Sequence[str] = ()) -> list[str]:
    """The distinct group values that can decide a pyramid's sides.

    These are the given values and the known labels that are present, and the
    first three others: more of them change no choice.  Values come in order
    of first appearance by the ``order`` column, or sorted when no order is
    given, since Spark rows have no order of their own.
    """
    first = F.min(order) if order else F.min(group)
    groups = df.filter(F.col(group).isNotNull()).groupBy(group).agg(first.alias("_first"))
    known = F.col(group).cast("string").isin([*MALE_LABELS, *FEMALE_LABELS, *map(str, given)])
    rows = (groups.filter(known).union(groups.filter(~known).orderBy("_first", group).limit(3))
            .orderBy("_first", group).collect())
    return [str(r[0]) for r in rows]


def choose_sides(values: Sequence[str], given: Sequence[str] | None = None) -> tuple[str, str]:
    """Left and right group of a pyramid from the group values present.

    Two given values must both be present and keep their order.  One given
    value must be present and goes left; the right is the only other value,
    else the only female label among the others.  Automatically, exactly two
    values are required: a single male label goes left, else a single female
    label goes right, else the order of first appearance.
    """
    values = list(values)
    if given:
        given = [str(g) for g in given]
        missing = [g for g in given if g not in values]
        if missing:
            raise ValueError(f"pyramid groups not present: {missing}; present are {values}")
        if len(given) >= 2:
            return given[0], given[1]
        left = given[0]
        others = [v for v in values if v != left]
        if len(others) == 1:
            return left, others[0]
        female = [v for v in others if v in FEMALE_LABELS]
        if len(female) == 1:
            return left, female[0]
        raise ValueError(f"cannot choose the right pyramid group among {others}")
    if len(values) != 2:
        raise ValueError(f"a pyramid needs exactly two groups, found {values}")
    male = [v for v in values if v in MALE_LABELS]
    if len(male) == 1:
        return male[0], next(v for v in values if v != male[0])
    female = [v for v in values if v in FEMALE_LABELS]
    if len(female) == 1:
        return next(v for v in values if v != female[0]), female[0]
    return values[0], values[1]


def pyramid_sides(df: DataFrame, group: str, given: Sequence[str] | None = None) -> DataFrame:
    """One row ``left, right`` chosen from the group values present."""
    left, right = choose_sides(group_values(df, group, given=given or ()), given)
    return df.sparkSession.createDataFrame([(left, right)], "left string, right string")


def pyramid_mirror(df: DataFrame, group: str, left: str, right: str, y: str = "value") -> DataFrame:
    """Keep the two sides, negate the left and keep magnitudes for labels."""
    is_left = F.col(group) == left
    return (df.filter(F.col(group).isin(left, right))
            .withColumn("side", F.when(is_left, "left").otherwise("right"))
            .withColumn("side_order", F.when(is_left, 1).otherwise(2).cast("int"))
            .withColumn("magnitude", F.abs(F.col(y)))
            .withColumn("y", F.when(is_left, -F.col(y)).otherwise(F.col(y))))


def last_points(df: DataFrame, series: str, x: str, chart: str = "line") -> DataFrame:
    """``show_label``: the greatest x of each series for line and area charts,
    every point for bars and columns."""
    if chart in ("column", "bar"):
        return df.withColumn("show_label", F.lit(True))
    last = df.groupBy(series).agg(F.max(x).alias("_last"))
    return (df.join(last, series).withColumn("show_label", F.col(x) == F.col("_last"))
            .drop("_last"))


def _sign(y: Column) -> Column:
    return F.when(y >= 0, F.lit(1)).when(y < 0, F.lit(-1))


def stack_normal(df: DataFrame, x: str, series: str, y: str = "value") -> DataFrame:
    """Lower and upper bound of each series in a stack at each x.

    Non-negative and negative values stack apart, in series order; null
    values contribute nothing and get null bounds.
    """
    w = (Window.partitionBy(x, "_sign").orderBy(F.col(series).asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, -1))
    out = df.withColumn("_sign", _sign(F.col(y)))
    lower = F.coalesce(F.sum(y).over(w), F.lit(0.0))
    out = out.withColumn("lower", F.when(F.col(y).isNotNull(), lower))
    return out.withColumn("upper", F.col("lower") + F.col(y)).drop("_sign")


def stack_percent(df: DataFrame, x: str, y: str = "value") -> DataFrame:
    """Each value's share, in percent, of the absolute sum of its sign at x."""
    w = Window.partitionBy(x, "_sign")
    out = df.withColumn("_sign", _sign(F.col(y)))
    total = F.sum(F.abs(F.col(y))).over(w)
    share = F.when(F.col(y).isNotNull() & (total != 0), F.lit(100.0) * F.col(y) / total)
    return out.withColumn("share", share).drop("_sign")


def flag_highlight(df: DataFrame, highlight: Sequence[str], series: str | None,
                   x: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Mark rows whose series (or x, for ungrouped bars) is highlighted.

    Returns the marked rows and the highlight values that match nothing.
    Values are compared as text, case-sensitively.
    """
    key = series or x
    values = [str(v) for v in highlight]
    marked = df.withColumn("highlighted", F.coalesce(F.col(key).cast("string").isin(values), F.lit(False)))
    spark = df.sparkSession
    wanted = spark.createDataFrame([(v,) for v in values], "value string")
    present = df.select(F.col(key).cast("string").alias("value")).distinct()
    return marked, wanted.join(present, "value", "left_anti")
