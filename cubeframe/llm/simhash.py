"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit i is set if it is set in more than half of the
XXH64 hashes of the text's word shingles.  Two fingerprints with at most
``distance`` differing bits differ in at most as many of their eight bytes, so
they agree in at least ``8 - distance`` positional bytes.  The inverted index
lists fingerprints under groups of positional bytes, chosen so that any pair
with that many agreements meets in a list.  Each pair that meets is tallied:
it goes on if it shares the guaranteed number of bytes, and is then verified
on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeframe.llm.components import components
from cubeframe.session import intermediate_tables, saved

BYTES = 8
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, size: int = 3) -> int:
    """SimHash of a text's ``size``-word shingles, repeats included.

    A-Z are lower-cased first.  A text with fewer words has one shingle, all
    its words; a text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    runs = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False))
    hashes = np.array(list(map(xxhash.xxh64_intdigest, runs, repeat(42))), ">u8")
    placed = hashes.view(np.uint8).reshape(-1, BYTES) + np.arange(0, 256 * BYTES, 256)
    ones = np.bincount(placed.ravel(), minlength=256 * BYTES).reshape(BYTES, 256) @ _BITS
    return int.from_bytes(np.packbits(2 * ones.ravel() > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3) -> DataFrame:
    """``(key, fingerprint)`` per row; the fingerprint is a signed long with
    the 64 bits."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), size) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).cast("string"))
            .mapInArrow(rows, f"key {kind}, fingerprint long").withColumnRenamed("key", key))


def byte_groups(distance: int, width: int = 4) -> list[tuple[int, ...]]:
    """Groups of byte positions such that every set of ``8 - distance``
    positions contains one, taken greedily by how many sets each adds."""
    agreeing = BYTES - distance
    left = set(combinations(range(BYTES), agreeing))
    groups = list(combinations(range(BYTES), min(width, agreeing)))
    chosen = []
    while left:
        best = max(groups, key=lambda g: sum(set(g) <= set(s) for s in left))
        chosen.append(best)
        left = {s for s in left if not set(best) <= set(s)}
    return chosen


def _list_key(value: str, group: tuple[int, ...]) -> str:
    mask = sum(0xFF << 8 * (BYTES - 1 - p) for p in group)
    return f"({value} & {mask - (1 << 64) if mask >> 63 else mask}L)"


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of distinct fingerprints at most ``distance``
    bits apart; ``prints`` has one column of distinct fingerprints."""
    if not 0 <= distance <= 4:
        raise ValueError("distance must be from 0 to 4 bits")
    groups = byte_groups(distance)
    column = prints.columns[0]
    posted = prints.select(
        F.col(column).alias("f"),
        F.expr("posexplode(array(" + ", ".join(_list_key(f"`{column}`", g) for g in groups) + ")) AS (g, k)"))
    differing = "(x.f ^ y.f)"
    shared = " + ".join(f"int(({differing} & {_list_key('-1L', (p,))}) = 0)" for p in range(BYTES))
    # A pair counts in the first list where it meets, so it appears once.
    first = "CASE " + " ".join(f"WHEN {_list_key(differing, g)} = 0 THEN {i}" for i, g in enumerate(groups)) + " END"
    return (posted.alias("x").join(posted.alias("y"), F.expr(
        f"x.g = y.g AND x.k = y.k AND x.f < y.f AND {shared} >= {BYTES - distance} "
        f"AND bit_count({differing}) <= {distance} AND x.g = {first}"))
        .select(F.col("x.f").alias("a"), F.col("y.f").alias("b")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    size: int = 3, distance: int = 3) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest key reachable over links, the
    document's own included.  Equal fingerprints are one node, so copies cost
    no links.  Null and blank texts share fingerprint 0 and so a component.
    Repeated rows stay; rows with a null key get the component of their text.
    An empty table gives no rows.
    """
    prints = saved(fingerprints(docs, key, text, size), "fingerprints")
    groups = components(links(prints.select("fingerprint").distinct(), distance), "fingerprint-links")
    placed = (prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    least = placed.groupBy("component").agg(F.min(key).alias("component_id"))
    return placed.join(least, "component").select(key, "fingerprint", "component_id")


def one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  size: int = 3, distance: int = 3) -> DataFrame:
    """One row of every component of ``docs``: that with the smallest key.

    A row with a null key stays if its component has no other keys; of rows
    that share the smallest key one stays.
    """
    # Written first, so that every use sees the same row numbers.
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    with intermediate_tables(docs.sparkSession):
        texts = rows.select("row", F.col("doc").getField(text).alias("text"))
        keys = rows.select("row", F.col("doc").getField(key).alias("key"))
        first = (near_duplicates(texts, "row", "text", size, distance).join(keys, "row").groupBy("component_id")
                 .agg(F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "row")).alias("first")))
        kept = saved(first.select("first.row"), "kept-documents", lasting=True)
    # A large corpus keeps too many rows to broadcast their numbers, so the join is planned alike for all.
    return rows.join(kept.hint("merge"), "row", "left_semi").select("doc.*")
