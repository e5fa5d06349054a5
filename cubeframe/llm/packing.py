"""Pack documents into as few fixed-size token sequences as best-fit can.

Texts become pieces of at most ``capacity`` ids.  Pieces are ranked by length,
longest first, and placed in supersteps, one for each length: the
sweep goes from the pieces' length up through the open gaps, so each piece
meets the smallest gap that holds it.  Pieces of one length that want the same
gap are told apart by rank: the r-th piece takes the r-th place.  Then the
gaps are updated and the next length follows.

Pieces of one length are alike, and so are gaps of one size, so a superstep
matches whole runs of them.  The table of runs depends on the capacity, not on
the number of documents; every piece finds its own place in it by its rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubeframe.llm.tokens import encoder
from cubeframe.llm.words import byte_blocks
from cubeframe.session import saved


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, piece, start, length, place, ids)``: each text's ids and
    ``end_id`` in pieces of ``capacity`` ids, the last one possibly shorter.

    ``place`` numbers the pieces of each length in their partition, from 0.

    Null and empty texts have the end id alone.  ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    kind = docs.schema[key].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, numbers = encoder(tokenizer).encode, SizeNumbers(capacity)
        for batch in batches:
            for first, data, offsets in byte_blocks(batch.column(1)):
                ids, bounds = encode(data, offsets)
                ids = np.insert(ids, bounds[1:], end_id)
                sizes = np.diff(bounds) + 1
                count = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                length = np.minimum(sizes[doc] - piece * capacity, capacity)
                ends = np.concatenate([[0], np.cumsum(length)])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(first + doc)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity),
                    pa.array(length), pa.array(numbers.take(length)), pa.Array.from_buffers(pa.binary(), len(doc), [
                        None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]),
                ], [key, "piece", "start", "length", "place", "ids"])

    return (docs.select(F.col(key), F.col(text).cast("string"))
            .mapInArrow(pieces, f"`{key}` {kind}, piece int, start long, length long, place long, ids binary"))


class SizeNumbers:
    """Number rows of each size in the order in which they come, from 0."""

    def __init__(self, capacity: int):
        self.met = np.zeros(capacity + 2, np.int64)

    def take(self, size: np.ndarray) -> np.ndarray:
        order = np.argsort(size, kind="stable")
        count = np.bincount(size, minlength=len(self.met))
        place = np.empty(len(size), np.int64)
        place[order] = np.arange(len(size)) - np.repeat(np.cumsum(count) - count, count)
        place += self.met[size]
        self.met += count
        return place


def best_fit(lengths: Mapping[int, int], capacity: int) -> np.ndarray:
    """Places for runs of pieces, longest first.

    ``lengths`` counts the pieces of each length.  A row holds the rank of a
    run's first piece, the pieces' length, how many share a sequence, the
    run's first sequence and the offset in it.
    """
    sizes: list[int] = []  # open gaps, ascending
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size: runs (first sequence, count)
    placed, rank, opened = [], 0, 0

    def leave(size: int, first: int, count: int) -> None:
        if size and count:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((first, count))

    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, count = gaps[size].pop()
                if not gaps[size]:
                    sizes.pop(at)
            else:
                size, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            share = size // length
            full, rest = divmod(min(left, count * share), share)
            placed.append((rank, length, share, first, capacity - size))
            leave(size - share * length, first, full)
            if rest:
                leave(size - rest * length, first + full, 1)
            leave(size, first + full + bool(rest), count - full - bool(rest))
            rank += full * share + rest
            left -= full * share + rest
    return np.array(placed, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length", place: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    Pieces of a sequence follow each other from offset 0 without gaps and sum
    to at most ``capacity``.  Lengths must be from 1 to ``capacity``; other
    rows, null lengths included, raise an error.  Equal rows are separate
    pieces.  Existing columns with the two new names are replaced.

    Pieces stay where they were written.  A piece's rank is its number among
    pieces of its length in its partition, after those of the partitions before
    and all longer ones, so ranking moves counts alone.  ``place`` names a column
    of ``pieces`` that has this number already, as ``token_pieces`` gives it; the
    frame must not have been shuffled since, and the column is left out.
    """
    size = F.col(length).cast("long")
    spark = pieces.sparkSession
    stored = saved(
        pieces.select(F.struct(*[F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset", place)]).alias("piece"),
                      F.when(size.between(1, capacity), size).otherwise(capacity + 1).alias("size"),
                      *([F.col(place).alias("place")] if place else []))
        .transform(lambda rows: rows if place else rows.withColumn("place", _numbers(capacity)("size"))).withColumn("partition", F.spark_partition_id()), "pieces")
    sizes = saved(stored.groupBy("partition", "size").agg(F.count(F.lit(1)).alias("n")), "piece-sizes")
    # At most one row for each length up to the capacity, whatever the input.
    counts = {row["size"]: row["n"] for row in sizes.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    if capacity + 1 in counts:
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    runs: dict[int, list] = {size: [] for size in counts}
    longer = {size: sum(n for other, n in counts.items() if other > size) for size in counts}
    for rank, size, share, sequence, offset in best_fit(counts, capacity).tolist():
        runs[size].append((rank - longer[size], share, sequence, offset))
    # As few rows: where the pieces of a length go.
    places = F.broadcast(spark.createDataFrame(
        list(runs.items()), "size long, runs array<struct<rank: long, share: long, sequence: long, offset: long>>"))
    earlier = Window.partitionBy("size").orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("partition", "size", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (stored.join(starts, ["partition", "size"]).join(places, "size").withColumn("rank", F.col("before") + F.col("place"))
            .withColumn("run", F.expr("element_at(filter(runs, r -> r.rank <= rank), -1)"))
            .select("piece.*", F.expr("run.sequence + (rank - run.rank) div run.share").alias("sequence_id"),
                    F.expr("run.offset + (rank - run.rank) % run.share * size").alias("offset")))


def _numbers(capacity: int) -> Callable:
    """Number the rows of each size in a partition, from 0."""

    @F.pandas_udf("long")
    def number(sizes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        numbers = SizeNumbers(capacity)
        for batch in sizes:
            yield pd.Series(numbers.take(batch.to_numpy(np.int64)))

    return number.asNondeterministic()
