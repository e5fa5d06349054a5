"""Saved JSON-stat 2.0 replies decoded into long cells and member lists.

A reply is one dataset (``id``, ``size``, ``dimension``, ``value``) or a
bundle of named datasets, of which the first in document order is used.
Member order is ``category.index`` (a map from code to position, or an array
of codes), else the order of ``category.label`` keys.  Values are a dense
array (nulls included) or a sparse object of positions.  Flat position p maps
to members with the last dimension varying fastest: member index of dimension
k is ``(p div stride_k) mod size_k`` where ``stride_k`` is the product of the
later sizes.

One reply is decoded inside one task, with array expressions; scale comes
from many replies spread over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeframe.sources.positions import member_rows

DATASET_TYPE = (
    "struct<id array<string>, size array<long>, value variant, "
    "dimension map<string, struct<label string, category struct<index variant, "
    "label map<string, string>>>>>"
)


def _first_dataset(payload: F.Column, keys: F.Column) -> F.Column:
    single = F.array_contains(keys, "id") | F.array_contains(keys, "dimension")
    path = F.concat(F.lit("$['"), F.element_at(keys, 1), F.lit("']"))
    return F.when(single, payload).otherwise(F.call_function("get_json_object", payload, path))


def spread(replies: DataFrame) -> DataFrame:
    """Replies hash-spread over the session's shuffle partitions by reply ID.

    A corpus often sits in a few large files, which Spark reads as a few
    tasks; parsing is CPU-bound, so the replies are spread first.  The
    partition count is explicit so that adaptive execution keeps it.
    """
    n = int(replies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return replies.repartition(n, "reply_id")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replies with their first dataset parsed, and an ``ok`` flag.

    A reply is not ok when it does not parse or lacks ``id`` or ``size``.
    """
    ds = F.from_json(_first_dataset(F.col("payload"), F.col("_keys")), DATASET_TYPE)
    keyed = replies.withColumn("_keys", F.expr("json_object_keys(payload)"))
    parsed = keyed.withColumn("_ds", F.when(F.expr("try_parse_json(payload)").isNotNull(), ds))
    ok = (F.col("_ds").isNotNull() & F.col("_ds.id").isNotNull() & F.col("_ds.size").isNotNull()
          & (F.size("_ds.id") == F.size("_ds.size")))
    return parsed.withColumn("ok", F.coalesce(ok, F.lit(False)))


def _member_codes(info: F.Column) -> F.Column:
    index = info["category"]["index"]
    labels = info["category"]["label"]
    kind = F.schema_of_variant(index)
    as_map = F.try_variant_get(index, "$", "map<string,long>")
    as_array = F.try_variant_get(index, "$", "array<string>")
    by_position = F.transform(
        F.array_sort(F.transform(F.map_entries(as_map), lambda e: F.struct(e["value"].alias("i"),
                                                                         e["key"].alias("c")))),
        lambda e: e["c"])
    return (F.when(kind.startswith("OBJECT"), by_position)
            .when(kind.startswith("ARRAY"), as_array)
            .otherwise(F.map_keys(labels)))


def _dimensions(ds: F.Column) -> F.Column:
    """Array of per-dimension structs: position, code, label, size, stride, members."""
    ids, sizes = ds["id"], ds["size"]
    n = F.size(ids)

    def one(d, k):
        info = ds["dimension"][d]
        later = F.slice(sizes, k + 2, F.greatest(n - k - 1, F.lit(0)))
        return F.struct(
            (k + 1).cast("int").alias("position"), d.alias("dim"),
            info["label"].alias("dim_label"), sizes[k].alias("size"),
            F.aggregate(later, F.lit(1).cast("long"), lambda a, x: a * x).alias("stride"),
            _member_codes(info).alias("codes"), info["category"]["label"].alias("labels"))

    return F.transform(ids, one)


def jsonstat_members(replies: DataFrame) -> DataFrame:
    """One row per reply, dimension and member.

    ``position`` is the dimension's 1-based place in ``id``, ``ordinal`` the
    member's 1-based place, ``size`` the declared size.  Unparsable replies
    give no rows.
    """
    parsed = parse_replies(spread(replies)).filter("ok")
    dims = parsed.select("reply_id", F.explode(_dimensions(F.col("_ds"))).alias("d"))
    members = dims.select("reply_id", "d", F.posexplode("d.codes").alias("_i", "code"))
    return members.select(
        "reply_id", F.col("d.dim").alias("dim"), F.col("d.dim_label").alias("dim_label"),
        F.col("d.position").alias("position"), "code",
        F.coalesce(F.col("d.labels")[F.col("code")], F.col("code")).alias("label"),
        (F.col("_i") + 1).cast("long").alias("ordinal"), F.col("d.size").alias("size"))


def decode_replies(replies: DataFrame) -> DataFrame:
    """Replies with ``dims`` and ``entries`` (see ``positions``), and ``ok``.

    Dense values give every position, including nulls; sparse values only the
    listed positions.  Unparsable replies have neither; the other columns stay.
    """
    value = F.col("_ds.value")
    dense = F.try_variant_get(value, "$", "array<double>")
    sparse = F.try_variant_get(value, "$", "map<string,double>")
    # Only an array is read as dense values and only an object as sparse ones.
    entries = F.coalesce(
        F.transform(dense, lambda v, i: F.struct(i.cast("long").alias("pos"), v.alias("value"))),
        F.transform(F.map_entries(sparse), lambda e: F.struct(e["key"].cast("long").alias("pos"), e["value"].alias("value"))))
    dims = F.transform(_dimensions(F.col("_ds")), lambda d: F.struct(
        d["dim"].alias("dim"), d["size"].alias("size"), d["stride"].alias("stride"), d["codes"].alias("codes"),
        F.transform(d["codes"], lambda code: d["labels"][code]).alias("labels")))
    parsed = parse_replies(spread(replies))
    return parsed.select(*replies.columns, "ok", F.when(F.col("ok"), dims).alias("dims"),
                         F.when(F.col("ok"), entries).alias("entries"))


def jsonstat_cells(decoded: DataFrame) -> DataFrame:
    """Long cells ``reply_id, table_id, pos, dim, code, label, value`` of decoded replies."""
    return member_rows(decoded.filter("ok"), "reply_id", "table_id")
