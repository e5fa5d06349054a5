"""Answer many cube queries at once.

Queries that keep the same dimensions of a cube, through the same groupings,
are of one *kind*: the cube's other dimensions are eliminated once for all of
them.  A kind's queries form *batches* in which every query has a bit.  Codes
are numbered per cube and dimension, and a batch holds, for every number, the
queries that allow the code as the bits of one long.  So the queries that want a
cell are found by looking up one number per dimension and combining them.

A batch takes as many queries as a long has bits, or ``answers.QUERIES`` if fewer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubeframe.operators import answers
from cubeframe.operators.answers import ALL_DIMS
from cubeframe.operators.cube import TOTAL
from cubeframe.operators.labels import label_columns
from cubeframe.session import dealt, saved
from cubeframe.sources.cells import DIMS

BITS = 64
#: A cell of an answer: its kind, and the number of its code in every dimension.
#: ``part`` splits the cells of kinds with much to do; it follows from the cell.
PLACE = ["kind", "part", *[f"at_{d}" for d in ALL_DIMS], "time"]
#: About as many cells meet a batch in one part of a kind.
PART_PAIRS = 4_000_000


class Plan(NamedTuple):
    """Queries in batches, and what finding their cells needs."""

    codes: DataFrame  #: per cube and dimension the codes that have a number
    kinds: DataFrame  #: per kind and dimension the number under which each code is shown
    batches: DataFrame  #: the queries of a batch and those that allow each code
    pairs: int  #: how often a cell meets a batch, at most


def _numbered(queries: DataFrame, selections: DataFrame, order: Sequence[str], apart: Sequence[str]) -> DataFrame:
    """Queries with their kind as ``by_<dim>``, batch and bit, in the given order.

    ``by_<dim>`` is null for a dimension to eliminate, else the grouping or ``''``.
    """
    uses = selections.groupBy("request_id").agg(*[
        F.max(F.when(F.col("dim") == d, F.coalesce("grouping", F.lit("")))).alias(f"by_{d}") for d in ALL_DIMS])
    named = queries.join(uses, "request_id", "left").withColumn("name", F.to_json(F.struct(*[f"by_{d}" for d in DIMS])))
    number = F.row_number().over(Window.partitionBy("table_id", "name", *apart).orderBy(*order)) - 1
    most = min(answers.QUERIES, BITS)
    return (named.withColumn("number", number)
            .withColumns({"batch": F.expr(f"number div {most}"), "bit": F.expr(f"shiftleft(1L, number % {most})")}))


def _place(d: str, code: Column | str) -> Column:
    """The number of a code in its cube's dimension; 0 if it has none."""
    return F.coalesce(F.array_position(f"codes_{d}", code), F.lit(0)).cast("int")


def plan_queries(queries: DataFrame, selections: DataFrame, allowed: DataFrame, groupings: DataFrame, loads: DataFrame,
                 order: Sequence[str] = ("request_id",), members: DataFrame | None = None) -> Plan:
    """Plan the answers to ``queries``, ``request_id, table_id`` and the columns of ``order``.

    ``selections`` has ``request_id, dim, grouping`` for every selected
    dimension, ``allowed`` is as for ``answer_queries`` and ``loads`` has the
    number of cells per table.  With ``members``, queries have a ``lang``; a
    batch then has one language and the labels of all codes in it.
    """
    apart = [] if members is None else ["lang"]
    planned = saved(_numbered(queries, selections, order, apart), "planned-queries")
    wanted = saved(planned.join(allowed.select("request_id", "dim", "code").distinct(), "request_id")
                   .groupBy("table_id", "name", *apart, "batch", "dim", "code").agg(F.bit_or("bit").alias("queries")), "wanted-codes")
    groups = groupings.dropDuplicates(["grouping", "dim", "code"])

    # Every code that a query shows or that belongs to a group it shows.
    used = [planned.select("table_id", F.lit(d).alias("dim"), F.col(f"by_{d}").alias("grouping")).distinct() for d in DIMS]
    listed = [wanted.select("table_id", "dim", "code"), planned.select("table_id", F.explode(F.array(*map(F.lit, DIMS))).alias("dim"), F.lit(TOTAL).alias("code")),
              reduce(DataFrame.unionByName, used).join(groups, ["grouping", "dim"]).select("table_id", "dim", "code")]
    if members is not None:
        listed.append(members.filter("dim = 'time'").select("table_id", "dim", "code").join(planned, "table_id", "left_semi"))
    codes = saved(reduce(DataFrame.unionByName, listed).groupBy("table_id").agg(*[
        F.sort_array(F.collect_set(F.when(F.col("dim") == d, F.col("code")))).alias(f"codes_{d}") for d in ALL_DIMS]), "codes")

    maps = groups.groupBy("grouping", "dim").agg(F.map_from_entries(F.collect_list(F.struct("code", "group_code"))).alias("groups"))
    kinds = (planned.groupBy("table_id", "name", *[f"by_{d}" for d in DIMS])
             .agg(F.bool_or(F.col("by_time").isNull()).alias("any_time"), F.countDistinct(*apart, "batch").alias("batches"))
             .join(wanted.groupBy("table_id", "name").agg(*[
                 F.collect_set(F.when(F.col("dim") == d, F.col("code"))).alias(f"shown_{d}") for d in ALL_DIMS]), ["table_id", "name"], "left")
             .join(codes, "table_id").join(loads, "table_id"))
    for d in DIMS:
        kinds = kinds.join(maps.filter(F.col("dim") == d).select(F.col("grouping").alias(f"by_{d}"), F.col("groups").alias(f"groups_{d}")), f"by_{d}", "left")

    def shown_at(d: str) -> Column:
        def at(code: Column, number: Column) -> Column:
            if d == "time":
                return F.when(F.col("any_time") | F.array_contains("shown_time", code), number + 1)
            group = F.col(f"groups_{d}")[code]
            return (F.when(F.col(f"by_{d}") != "", F.when(F.array_contains(f"shown_{d}", group), _place(d, group)))
                    .when(F.array_contains(f"shown_{d}", code), number + 1))
        return F.transform(f"codes_{d}", at).alias(f"shown_at_{d}")

    kinds = saved(kinds.select(
        F.monotonically_increasing_id().alias("kind"), "table_id", "name", "any_time", "batches", "loads",
        (F.expr(f"loads * batches div {PART_PAIRS}") + 1).cast("int").alias("parts"),
        *[F.col(f"by_{d}").isNotNull().alias(f"keeps_{d}") for d in DIMS], *[shown_at(d) for d in ALL_DIMS]), "kinds")

    key, columns = ["table_id", "name", *apart, "batch"], list(dict.fromkeys((*order, "request_id")))
    one = (planned.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("number", *columns))).alias("queries"),
        F.bit_or("bit").alias("all"), F.coalesce(F.bit_or(F.when(F.col("by_time").isNull(), F.col("bit"))), F.lit(0).cast("long")).alias("always"))
        .join(wanted.groupBy(*key).agg(*[
            F.map_from_entries(F.collect_list(F.when(F.col("dim") == d, F.struct("code", "queries")))).alias(f"wanted_{d}") for d in ALL_DIMS]), key, "left")
        .join(codes, "table_id").join(kinds.select("table_id", "name", "kind", "parts"), ["table_id", "name"]))

    def allowing(d: str) -> Column:
        # Number 0 is an eliminated dimension or, on time, a period without a number.
        asked = F.transform(f"codes_{d}", lambda code: F.coalesce(F.col(f"wanted_{d}")[code], F.lit(0).cast("long")))
        if d == "time":
            asked = F.transform(asked, lambda some: some.bitwiseOR(F.col("always")))
        return F.concat(F.array("always" if d == "time" else "all"), asked).alias(f"allowing_{d}")

    shown = []
    if members is not None:
        one = one.join(_labels(codes, planned.select("table_id", "lang").distinct(), members), ["table_id", "lang"])
        shown = ["lang", *[f"labels_{d}" for d in ALL_DIMS]]
    batches = saved(one.select("kind", "parts", F.monotonically_increasing_id().alias("batch"), "table_id",
                               *[F.col("queries")[c].alias(f"{c}s") for c in columns],
                               *[allowing(d) for d in ALL_DIMS], *shown), "batches")
    pairs = kinds.agg(F.sum(F.expr("loads * batches"))).first()[0] or 0
    return Plan(codes, kinds, batches, pairs)


def _labels(codes: DataFrame, langs: DataFrame, members: DataFrame) -> DataFrame:
    """``table_id, lang, labels_<dim>``: the label of every number, null for 0."""
    listed = reduce(DataFrame.unionByName, [
        codes.select("table_id", F.lit(d).alias("dim"), F.posexplode(f"codes_{d}").alias("number", "code")) for d in ALL_DIMS])
    rows = listed.join(langs, "table_id").select(
        "table_id", "lang", "dim", "number", *[F.when(F.col("dim") == d, F.col("code")).alias(d) for d in ALL_DIMS])
    named = label_columns(rows, members, ALL_DIMS, F.col("lang")).groupBy("table_id", "lang").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("dim") == d, F.struct("number", F.col(d).alias("label"))))).alias(d) for d in ALL_DIMS])
    return named.select("table_id", "lang", *[
        F.concat(F.array(F.lit(None).cast("string")), F.col(d)["label"]).alias(f"labels_{d}") for d in ALL_DIMS])


def placed(cells: DataFrame, plan: Plan) -> DataFrame:
    """Cells once for every kind of query that shows them, with their ``PLACE``."""
    numbered = cells.join(plan.codes, "table_id").select(*cells.columns, *[_place(d, F.col(d)).alias(f"code_{d}") for d in ALL_DIMS])
    found = numbered.join(plan.kinds.drop("name", "batches", "loads"), "table_id")
    for d in DIMS:
        shown = F.get(f"shown_at_{d}", F.col(f"code_{d}") - 1)
        found = found.withColumn(f"at_{d}", F.when(F.col(f"keeps_{d}"), shown).otherwise(0)).filter(F.col(f"at_{d}").isNotNull())
    found = (found.filter(F.when(F.col("code_time") == 0, F.col("any_time")).otherwise(F.get("shown_at_time", F.col("code_time") - 1).isNotNull()))
             .withColumn("at_time", F.col("code_time")))
    return found.withColumn("part", F.pmod(F.hash(*[f"at_{d}" for d in ALL_DIMS], "time"), "parts"))


def side_by_side(found: DataFrame, plan: Plan) -> DataFrame:
    """Bring the cells of each part of a kind together, in tasks of about equal work."""
    return dealt(found, "kind", "part", rows=plan.pairs // 8)


def asking(found: DataFrame, plan: Plan) -> DataFrame:
    """Each cell with every batch that has queries for it: their bits are ``asked``."""
    asked = reduce(Column.bitwiseAND, [F.get(f"allowing_{d}", F.col(f"at_{d}")) for d in ALL_DIMS])
    batches = plan.batches.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).drop("parts")
    return found.join(batches.hint("shuffle_hash"), ["kind", "part"]).withColumn("asked", asked).filter("asked != 0")


def one_per_query(asked: DataFrame) -> DataFrame:
    """Every row once for each query in ``asked``, with the query's number in ``bit``."""
    return asked.withColumn("bit", F.explode(F.array(*map(F.lit, range(BITS))))).filter("(shiftright(asked, bit) & 1L) = 1L")


def answer_queries(current: DataFrame, profile: DataFrame, queries: DataFrame, selections: DataFrame,
                   allowed: DataFrame, groupings: DataFrame, loads: DataFrame, members: DataFrame) -> DataFrame:
    """``request_id, table_id, lang, district, gender, age, origin, time, value``.

    ``allowed`` lists the codes that each query may show, ``request_id, dim,
    code``: group codes where a grouping is selected, member codes otherwise.
    Eliminated dimensions are null; one that stores a total is collapsed to it
    and others are summed, as are the members of a group.  Codes show their
    label in the query's language if they have one.
    """
    plan = plan_queries(queries, selections, allowed, groupings, loads, members=members)
    cells = placed(current.join(profile.select("table_id", *[f"total_{d}" for d in DIMS]), "table_id"), plan)
    for d in DIMS:
        cells = cells.filter(F.col(f"keeps_{d}") | ~F.col(f"total_{d}") | (F.col(d) == TOTAL))
    found = side_by_side(cells.select(*PLACE, "value"), plan).groupBy(*PLACE).agg(F.sum("value").alias("value"))
    labels = [F.get(f"labels_{d}", F.col(f"at_{d}")).alias(d) for d in DIMS]
    period = F.coalesce(F.get("labels_time", F.col("at_time")), "time").alias("time")
    rows = one_per_query(asking(found, plan).select("asked", "request_ids", "table_id", "lang", *labels, period, "value"))
    return rows.select(F.get("request_ids", F.col("bit")).alias("request_id"), "table_id", "lang", *ALL_DIMS, "value")
