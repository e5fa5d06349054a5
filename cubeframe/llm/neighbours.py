"""Approximate nearest neighbours of stated queries with a hash-prefix forest.

All vectors are dealt into blocks of bounded size, and every block answers
every query.  A block keeps a forest: for each tree an array of hash strings,
one bit per random hyperplane, in sorted order, so vectors that share a prefix
stand together.  A query descends in all trees to its longest matching
prefixes and then ascends in all of them at once, one bit at a time, until
they hold enough candidates.  Candidates are ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 64
BITS = 32
#: Candidates that a query gathers in any block, however small its share.
LEAST = 2048


class Forest:
    """Sorted hash strings of some vectors (rows of a matrix)."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.centre = vectors.mean(axis=0)
        self.planes = np.random.default_rng(seed).standard_normal((TREES, vectors.shape[1], BITS))
        keys = [self._hash(vectors, t) for t in range(TREES)]
        self.order = [np.argsort(k, kind="stable") for k in keys]
        self.keys = [k[o] for k, o in zip(keys, self.order, strict=True)]
        self.size = len(vectors)

    def _hash(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        return ((vectors - self.centre) @ self.planes[tree] > 0) @ (1 << np.arange(BITS - 1, -1, -1))

    def search(self, queries: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """For each query the rows under the deepest prefixes that together
        hold ``enough`` of them, or all rows."""
        width = 1 << np.arange(BITS + 1)  # of a subtree, by the number of last bits left open
        spans = np.empty((TREES, 2, len(queries), BITS + 1), np.int32)
        for t in range(TREES):
            low = self._hash(queries, t)[:, None] // width * width
            spans[t, 0] = np.searchsorted(self.keys[t], low)
            spans[t, 1] = np.searchsorted(self.keys[t], low + width)
        held = (spans[:, 1] - spans[:, 0]).sum(axis=0)
        for q in range(len(queries)):
            found = np.zeros(self.size, bool)
            for level in range(int(np.searchsorted(held[q], enough)), BITS + 1):
                for t in range(TREES):
                    found[self.order[t][spans[t, 0, q, level]:spans[t, 1, q, level]]] = True
                if found.sum() >= enough:
                    break
            yield np.flatnonzero(found)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
            share: float = 0.4, block_rows: int = 16_384, query_rows: int = 2_048) -> DataFrame:
    """``(query_id, rank, <key>, score)``: the ``k`` nearest rows found for each
    row that ``is_query`` selects, by Euclidean distance, nearest first.

    Equally near rows are ranked by key.  A query's own key is no candidate;
    with fewer than ``k`` candidates all are returned.  Null, empty and zero
    vectors, and vectors with null or non-finite components, take no part, and
    vectors are compared only with others of their dimension.  Rows with a
    null key are left out; of rows with one key, one counts.  ``share`` is the
    part of a block's vectors that a query must gather before it stops
    ascending: more finds more of the true neighbours and costs more.
    """
    good = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("q")).filter(
        "id IS NOT NULL AND exists(v, x -> x != 0) AND forall(v, x -> x IS NOT NULL AND abs(x) < double('inf'))")
    size = good.agg(F.count("*"), F.count_if("q")).first()
    blocks, query_blocks = -(-size[0] // block_rows) or 1, -(-size[1] // query_rows) or 1
    own = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = good.select("id", "v", F.size("v").alias("d"), own(blocks, 1).alias("b"), every(query_blocks).alias("c"))
    queries = good.filter("q").select("id", "v", F.size("v").alias("d"), own(query_blocks, 2).alias("c"), every(blocks).alias("b"))

    def search(near: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        near, asked = (x.drop_duplicates("id").sort_values("id") for x in (near, asked))
        found = []
        if len(near) and len(asked):
            ids, points, wanted = near["id"].to_numpy(), np.stack(near["v"]), np.stack(asked["v"])
            enough = max(int(share * len(points)), LEAST)
            for query, point, rows in zip(asked["id"], wanted, Forest(points).search(wanted, min(enough, len(points))), strict=True):
                rows = rows[ids[rows] != query]
                score = np.sqrt(((points[rows] - point) ** 2).sum(axis=1))
                best = np.argsort(score, kind="stable")[:k]  # rows are in key order
                found.append(pd.DataFrame({"query_id": query, "id": ids[rows[best]], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    kind = good.schema["id"].dataType.simpleString()
    found = (rows.groupBy("d", "b", "c").cogroup(queries.groupBy("d", "b", "c"))
             .applyInPandas(search, f"query_id {kind}, id {kind}, score double"))
    # At most k rows from each block.
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (found.withColumn("rank", order).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
