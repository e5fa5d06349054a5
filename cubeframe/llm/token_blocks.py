"""Token ids in compact files of patched frame-of-reference blocks.

A block holds up to 512 ids.  It stores their minimum, the differences from
it packed at a bit width that fits most of them, and a list of exceptions with
the upper bits of the rest.  Segments of whole documents carry their blocks,
an index of block starts and the documents' keys and sizes.  Segments are rows
of Parquet files, so any storage that Spark reaches can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeframe.llm.tokens import encoder
from cubeframe.llm.words import byte_blocks

BLOCK = 512
#: The share of a block's differences that the packed width must fit.
PERCENTILE = 90
_HEADER = np.dtype([("least", "<u4"), ("count", "<u2"), ("outliers", "<u2"), ("width", "<u4")])


def pack(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Blocks of ids as bytes, and where each block starts."""
    parts, starts, at = [], [], 0
    for first in range(0, len(ids), BLOCK):
        block = ids[first:first + BLOCK].astype(np.uint32)
        least = block.min()
        above = block - least
        fitting = np.partition(above, (len(above) - 1) * PERCENTILE // 100)[(len(above) - 1) * PERCENTILE // 100]
        width = int(fitting).bit_length()
        bits = np.unpackbits(above.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width:]
        upper = above.astype(np.uint64) >> np.uint64(width)
        outlier = np.flatnonzero(upper)
        header = np.array([(least, len(block), len(outlier), width)], _HEADER)
        parts += [header.tobytes(), np.packbits(bits).tobytes(),
                  outlier.astype("<u2").tobytes(), upper[outlier].astype("<u4").tobytes()]
        starts.append(at)
        at += sum(map(len, parts[-4:]))
    return b"".join(parts), np.array(starts, np.int32)


def unpack(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at ``starts``."""
    found = [np.empty(0, np.uint32)]
    for start in starts.tolist():
        head = np.frombuffer(data, _HEADER, 1, start)[0]
        count, width, outliers = int(head["count"]), int(head["width"]), int(head["outliers"])
        at = start + _HEADER.itemsize
        packed = np.frombuffer(data, np.uint8, (count * width + 7) // 8, at)
        bits = np.zeros((count, 32), np.uint8)
        bits[:, 32 - width:] = np.unpackbits(packed, count=count * width).reshape(count, width)
        above = np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint32)
        at += len(packed)
        place = np.frombuffer(data, "<u2", outliers, at)
        above[place] |= np.frombuffer(data, "<u4", outliers, at + 2 * outliers) << np.uint32(width)
        found.append(above + head["least"])
    return np.concatenate(found)


def write_token_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                    key: str = "doc_id", text: str = "text") -> None:
    """Write every text's ids and ``end_id`` to ``folder``, in ascending key order.

    Null and empty texts have the end id alone.  Rows with equal keys stand
    together, null keys first.  An empty table gives an empty file.
    """
    kind = docs.schema[key].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        encode = encoder(tokenizer).encode
        for batch in batches:
            for first, data, offsets in byte_blocks(batch.column(1)):
                ids, bounds = encode(data, offsets)
                ids = np.insert(ids, bounds[1:], end_id)
                blocks, starts = pack(ids)
                docs = len(offsets) - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([written], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, docs], pa.int32()), batch.column(0).slice(first, docs)),
                    pa.array([np.diff(bounds) + 1], pa.list_(pa.int64())),
                    pa.array([starts], pa.list_(pa.int32())), pa.array([blocks], pa.binary()),
                ], ["part", "ids_before", "keys", "sizes", "starts", "blocks"])
                written += len(ids)

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(key), F.col(text).cast("string")).repartitionByRange(n, key).sortWithinPartitions(key)
     .mapInArrow(segments, f"part int, ids_before long, keys array<{kind}>, sizes array<long>, starts array<int>, blocks binary")
     .write.parquet(folder))


def read_token_ids(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """``(key, start, ids)`` per document, read back from ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    rows = spark.read.parquet(folder)
    kind = rows.schema["keys"].dataType.elementType.simpleString()
    # One row per written partition, so the window is small.
    totals = rows.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = totals.select("part", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                sizes = row.column("sizes").flatten().to_numpy()
                ids = unpack(row.column("blocks")[0].as_py(), row.column("starts").flatten().to_numpy())
                ends = np.cumsum(sizes)
                held = pa.Array.from_buffers(pa.binary(), len(sizes), [
                    None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [row.column("keys").flatten(), pa.array(ends - sizes + row.column("first")[0].as_py()), held],
                    [key, "start", "ids"])

    return (rows.join(F.broadcast(before), "part")
            .select("keys", "sizes", "starts", "blocks", (F.col("ids_before") + F.col("before")).alias("first"))
            .mapInArrow(documents, f"`{key}` {kind}, start long, ids binary"))
