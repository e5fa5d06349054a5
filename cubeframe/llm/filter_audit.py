"""What every filter removes in every order of a filter chain.

Each document has a mask with one bit for every filter that it fails.  Spark
counts the documents of each part of the corpus by mask, which is all that the
orders depend on: at most ``2 ** n`` cells a part, whatever its size.

The survivors of every subset of filters then come from a Gray-code walk,
which switches a single filter on or off at each step.  Each cell keeps a
counter of its active failures; it leaves the survivors when the counter rises
from 0 and comes back when it falls to 0.  What a filter removes at a step of
an order is the difference between two stored states.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeframe.session import saved

MEASURES = ("documents", "good", "toxic")
#: Parts whose rows go into one output batch: 64 parts of 5 filters are 38,400 rows.
PARTS_AT_ONCE = 64


def count_failures(docs: DataFrame, filters: Mapping[str, Column], part: Column, good: Column, toxic: Column,
                   copies: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(part, mask, documents, good, toxic)``: documents by the filters they fail.

    ``filters`` maps names to conditions that are true for failing documents;
    bit i of ``mask`` stands for the i-th name.  ``copies`` names one more
    filter, the last, which every document fails whose text equals that of a
    document with a smaller key.  Of repeated rows of one key, one counts as
    the original.  Null keys come after all others, null texts count as empty,
    null conditions as false and a null part as ``''``.

    Copies share their other failures, so they are counted without joining or
    sorting them: all documents count as copies first, and then one original
    of each text moves to the cell without that bit.
    """
    def bit(condition: Column, place: int) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("int") * (1 << place)

    mask = sum((bit(condition, i) for i, condition in enumerate(filters.values())), F.lit(0))
    one = F.lit(1).cast("long")
    rows = docs.select(
        F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), one.alias("documents"),
        *[F.coalesce(flag, F.lit(False)).cast("long").alias(name) for name, flag in (("good", good), ("toxic", toxic))],
        F.col(key).alias("doc"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("digest"))
    sums = [F.sum(m).alias(m) for m in MEASURES]
    if copies is None:
        return rows.groupBy("part", "mask").agg(*sums)
    rows = saved(rows, "failures")
    last = 1 << len(filters)
    first = rows.groupBy("digest").agg(F.min(F.struct(
        F.col("doc").isNull().alias("no_key"), "doc", "part", "mask", "good", "toxic")).alias("first"))
    originals = first.select("first.part", "first.mask", one.alias("documents"), "first.good", "first.toxic")
    moved = originals.unionByName(originals.select(
        "part", (F.col("mask") + last).alias("mask"), *[(-F.col(m)).alias(m) for m in MEASURES]))
    return (rows.groupBy("part", (F.col("mask") + last).alias("mask")).agg(*sums)
            .unionByName(moved.groupBy("part", "mask").agg(*sums))
            .groupBy("part", "mask").agg(*sums).filter("documents > 0"))


def survivors(cells: np.ndarray) -> np.ndarray:
    """Survivors of every subset of filters; ``cells`` and the result have one
    row for each mask and any further axes."""
    masks = np.arange(len(cells))
    active = np.zeros(len(cells), int)
    running = cells.sum(0)
    states = np.empty((len(cells), *cells.shape[1:]), cells.dtype)
    states[0] = running
    subset = 0
    for step in range(1, len(cells)):
        toggled = step & -step  # the bit in which neighbouring Gray codes differ
        subset ^= toggled
        failing = (masks & toggled) > 0
        if subset & toggled:
            running = running - cells[failing & (active == 0)].sum(0)
            active[failing] += 1
        else:
            active[failing] -= 1
            running = running + cells[failing & (active == 0)].sum(0)
        states[subset] = running
    return states


def audit_orders(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per part, order of all filters and step, from ``count_failures``.

    ``filter_order`` joins the names in the order of use; at ``step`` k (from
    1) its k-th filter runs on what the earlier ones kept.  ``kept`` counts
    the documents left after it and ``removed`` those it removes.
    ``redundant`` ones fail it but had gone before, ``unique_fails`` fail no
    other filter.  ``good_lost`` and ``toxic_lost`` count such documents among
    the removed, and ``shapley`` sums the filter's removals over all orders.
    An empty table gives no rows.
    """
    n = len(names)
    orders = list(permutations(range(n)))
    steps = np.array(orders)
    after = np.cumsum(1 << steps, axis=1)  # the subset in use after each step
    before = after - (1 << steps)
    alone = 1 << np.arange(n)
    failing = (np.arange(1 << n)[:, None] & alone) > 0
    order_names = ["".join(names[i] for i in order) for order in orders]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PARTS_AT_ONCE):
                rows = batch.slice(start, PARTS_AT_ONCE)
                # Masks, parts and measures.
                cells = np.zeros((1 << n, len(rows), len(MEASURES)), np.int64)
                lists = rows.column("cells")
                owner = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
                flat = lists.flatten()
                mask = flat.field("mask").to_numpy()
                for m, name in enumerate(MEASURES):
                    cells[mask, owner, m] = flat.field(name).to_numpy()
                states = survivors(cells)
                lost = states[before] - states[after]  # orders, steps, parts, measures
                removed = lost[..., 0]
                fails = np.einsum("mf,mp->fp", failing, cells[..., 0])
                shapley = np.zeros((n, len(rows)), np.int64)
                np.add.at(shapley, steps, removed)
                columns = [states[after][..., 0], removed, fails[steps] - removed, cells[alone][steps][..., 0],
                           lost[..., 1], lost[..., 2], shapley[steps]]
                size = len(orders) * n
                yield pa.RecordBatch.from_arrays([
                    rows.column("part").take(pa.array(np.repeat(np.arange(len(rows)), size))),
                    pa.array(np.repeat(order_names, n).tolist() * len(rows)),
                    pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders) * len(rows))),
                    *[pa.array(np.moveaxis(c, 2, 0).ravel()) for c in columns],
                ], ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                    "good_lost", "toxic_lost", "shapley"])

    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", *MEASURES)).alias("cells"))
    return parts.mapInArrow(audit, "part string, filter_order string, step int, kept long, removed long, "
                                   "redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long")
