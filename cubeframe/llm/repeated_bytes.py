"""Remove long byte strings that an earlier document already holds.

Strings are told apart by bucket refinement, as when sorting suffixes: offsets
start in buckets of equal q-grams, a bucket of 16 bytes is refined by the
bucket identifiers 16 bytes further on to 32 bytes, and these again by later
ones to the full depth.  Every level reuses the identifiers of the one before.

Not every offset has to be sorted.  All full-depth strings around one minimal
q-gram form a segment, and the shuffle carries one row per segment:

1. Rows meet in the bucket of their q-gram, refined by the segment's identifier.
   A segment that an earlier document holds too is removed whole.
2. Where a q-gram has several segments, they may still share strings at their
   edges.  Only there is every single offset sorted by its full-depth bucket.

Copies inside one Arrow batch are settled before the shuffle, so a string in a
third of all documents sends one row per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubeframe.llm.words import byte_blocks, lowest, mix
from cubeframe.session import saved

GRAM = 20
#: Longest segment in offsets; longer ones, in periodic text, are cut.
SEGMENT = 32
_BYTES = np.random.default_rng(5).integers(1 << 63, size=256, dtype=np.uint64) * 2 + 1
_FACTOR = 0x9E3779B97F4A7C15


def _buckets(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket identifiers of the q-gram and of the ``depth`` bytes at every
    offset that has them."""
    def refine(ids: np.ndarray, later: int) -> np.ndarray:
        return mix(ids[:len(ids) - later] * np.uint64(_FACTOR) ^ mix(ids[later:]))

    ids, size, factor = _BYTES[data], 1, _FACTOR
    grams = ids
    while size * 2 <= depth:
        ids = ids[:len(ids) - size] * np.uint64(factor) + ids[size:]
        size, factor = size * 2, factor * factor % (1 << 64)
        if size == 16:
            grams = refine(ids, GRAM - size)
    return grams, refine(ids, depth - size)


def _segments(data: np.ndarray, offsets: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """Document, first offset, number of offsets, q-gram bucket and identifier
    of the segments of a block."""
    if len(data) < depth:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams, full = _buckets(data, depth)
    least = lowest(grams[:len(full) + depth - GRAM], depth - GRAM + 1)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(full)]
    inside = np.arange(len(full)) + depth <= offsets[1:][doc]
    edge = np.ones(len(full) + 1, bool)
    edge[1:-1] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])
    bounds = np.flatnonzero(edge)
    size = np.diff(bounds)
    parts = -(-size // SEGMENT)
    first = np.repeat(bounds[:-1], parts) + SEGMENT * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    last = np.minimum(first + SEGMENT, np.repeat(bounds[1:], parts)) - 1
    first, last = first[inside[first]], last[inside[first]]
    # Its first and last string cover a segment.
    name = mix(full[first] * np.uint64(_FACTOR) ^ mix(full[last] + (last - first).astype(np.uint64)))
    return doc[first], first - offsets[doc[first]], last - first + 1, least[first], name


def _settle(doc: np.ndarray, start: np.ndarray, count: np.ndarray, gram: np.ndarray, name: np.ndarray,
            depth: int) -> tuple[np.ndarray, ...]:
    """Keep a batch's first document of every segment and merge the others
    into removed spans, told by a negative length."""
    _, group = np.unique(mix(gram) ^ name, return_inverse=True)
    first = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, group, doc)
    later = np.flatnonzero(doc > first[group])
    later = later[np.lexsort((start[later], doc[later]))]
    own, begin, end = doc[later], start[later], start[later] + count[later] - 1 + depth
    fresh = np.ones(len(later), bool)
    fresh[1:] = (own[1:] != own[:-1]) | (begin[1:] > end[:-1])
    heads = np.flatnonzero(fresh)
    tails = np.append(heads[1:], len(later))[:len(heads)] - 1
    kept = doc == first[group]
    spread = mix(own[heads].astype(np.uint64) ^ (begin[heads].astype(np.uint64) << np.uint64(32)))
    return (np.append(doc[kept], own[heads]), np.append(start[kept], begin[heads]),
            np.append(count[kept], begin[heads] - end[tails]), np.append(gram[kept], spread), np.append(name[kept], spread))


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", depth: int = 50) -> DataFrame:
    """``(key, begin, end)``: byte spans covered by strings of ``depth`` bytes
    that also start in a document with a smaller key; spans may overlap.

    ``docs`` may have null texts; rows with a null key take no part.  Rows
    that share a key must share their text, and don't remove each other.
    """
    if not GRAM <= depth <= 2 * SEGMENT:
        raise ValueError(f"depth must be from {GRAM} to {2 * SEGMENT} bytes")
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text")).filter("doc IS NOT NULL")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = batch.column(0).to_numpy(), []
            for row, data, offsets in byte_blocks(batch.column(1)):
                doc, *rest = _segments(data, offsets, depth)
                found.append((keys[row + doc], *rest))
            if found:
                doc, start, count, gram, name = _settle(*map(np.concatenate, zip(*found, strict=True)), depth)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                     pa.array(gram.view(np.int64)), pa.array(name.view(np.int64))], ["doc", "start", "count", "gram", "name"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_blocks(batch.column(1)):
                own = batch.slice(row, len(offsets) - 1)
                spans = own.column(2).flatten()
                start, count = (x.to_numpy().astype(np.int64) for x in spans.flatten())
                doc = np.repeat(np.arange(len(own)), own.column(2).value_lengths().to_numpy())
                at = np.repeat(start, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                doc = np.repeat(doc, count)
                full = _buckets(data, depth)[1][offsets[doc] + at]
                yield pa.RecordBatch.from_arrays(
                    [own.column(0).take(pa.array(doc)), pa.array(at.astype(np.int32)), pa.array(full.view(np.int64))],
                    ["doc", "start", "full"])

    bucket, segment = Window.partitionBy("gram"), Window.partitionBy("gram", "name")
    met = saved(
        docs.mapInArrow(segments, "doc long, start int, count int, gram long, name long").repartition(n, "gram")
        .withColumn("first", F.min("doc").over(segment))
        .withColumn("several", F.min("name").over(bucket) != F.max("name").over(bucket))
        .withColumn("later", (F.col("count") < 0) | (F.col("doc") > F.col("first")))
        .filter("later OR several").select("doc", "start", "count", "later"), "segments")
    whole = met.filter("later").select("doc", F.col("start").alias("begin"), F.expr(
        f"IF(count < 0, start - count, start + count - 1 + {depth})").alias("end"))
    unsure = met.filter("NOT later").groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    single = (docs.join(unsure, "doc").select("doc", "text", "spans")
              .mapInArrow(strings, "doc long, start int, full long"))
    edges = saved(
        single.withColumn("first", F.min("doc").over(Window.partitionBy("full"))).filter("doc > first")
        .select("doc", F.col("start").alias("begin"), (F.col("start") + depth).alias("end")), "segment-edges")
    return whole.union(edges).withColumnRenamed("doc", key)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", depth: int = 50) -> DataFrame:
    """``(key, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    Every byte covered by a span of ``repeated_spans`` goes; ``kept`` has the
    other bytes, ``n_spans`` counts maximal removed runs.  Null texts are
    empty.  Rows with a null key lose nothing.
    """
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    spans = (repeated_spans(docs, "key", "text", depth).groupBy(F.col("key").alias("doc"))
             .agg(F.collect_list(F.struct("begin", "end")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, spans in zip(batch.column(1), batch.column(2), strict=True):
                data = (value.as_py() or "").encode()
                if not spans.is_valid:
                    rows.append((len(data), 0, 0, data))
                    continue
                begin, end = (np.asarray(x) for x in spans.values.flatten())
                change = np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
                gone = np.cumsum(change)[:len(data)] > 0
                runs = int(gone[0]) + np.count_nonzero(gone[1:] & ~gone[:-1])
                rows.append((len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            size, removed, runs, kept = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                 pa.array(kept, pa.binary())], [key, "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.join(spans, F.col("key").cast("long") == F.col("doc"), "left").select("key", "text", "spans")
            .mapInArrow(cut, f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))
