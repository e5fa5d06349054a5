"""Remove passages that documents share with earlier documents.

Two kinds of passages are compared, both in the whole texts:

1. Windows of a fixed number of words at starts that the words themselves
   choose, so a passage pasted into different paragraphs is still cut alike.
   These match word for word, and grow by the equal words around them.
2. Paragraphs (lines), by name for equal ones and by MinHash bands over their
   word shingles for similar ones.  Differing paragraphs that collide in a band
   are verified by their exact Jaccard similarity.

Matching passages form clusters, of paragraphs by connected components.  A
cluster keeps the copies in its first document and loses all others.  Equal
paragraphs are compared once.  The many versions of an edited paragraph are
linked inside their bucket, where a version that is linked already needs no
further links, so their pairs are never listed.

Copies inside one Arrow batch are settled before the shuffle, so a passage in
a third of all documents sends few rows to its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubeframe.llm.components import components
from cubeframe.llm.words import Words, byte_blocks, find_words, hash_runs, lowest, mix, shingles
from cubeframe.session import intermediate_tables, saved

SHINGLE = 5
#: At a similarity of 0.8, 8 bands of 3 values collide with a probability of
#: 1 - (1 - 0.8^3)^8 = 0.997.
BANDS, ROWS = 8, 3
_ORDERS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
#: A window starts at every line and at the least shingle of every ``STARTS``, so any passage of
#: ``WINDOW + STARTS - 1`` = 36 words or more has a whole one.
WINDOW, STARTS = 25, 12
#: Keys with over one in ``COMMON`` of all rows are joined by broadcast; there are fewer of them.
COMMON = 1000
#: Documents whose texts are unpacked at a time when passages are cut out.
ROWS_AT_ONCE = 500
_COLUMNS = ["key", "name", "doc", "earlier", "at", "begin", "end"]
_SCHEMA = "key long, name long, doc long, earlier long, at int, begin int, end int"
_AROUND = ("doc long, begin int, n long, before array<long>, after array<long>, "
           "starts array<int>, ends array<int>")


def _line_starts(data: np.ndarray, words: Words) -> np.ndarray:
    """The first word of every line that has words, and the number of words."""
    line = np.searchsorted(np.flatnonzero(data == 10), words.start)
    fresh = np.ones(len(line) + 1, bool)
    fresh[1:-1] = (line[1:] != line[:-1]) | (words.doc[1:] != words.doc[:-1])
    return np.flatnonzero(fresh)


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, first and last byte and name of a block's windows."""
    words = find_words(data, offsets)
    marks, place, bounds = shingles(words, SHINGLE)
    first = _line_starts(data, words)[:-1]
    if len(marks) >= STARTS:
        low = lowest(marks, STARTS)
        inside = np.arange(len(low)) + STARTS <= np.repeat(bounds[1:], np.diff(bounds))[:len(low)]
        first = np.union1d(first, place[np.isin(marks, np.unique(low[inside]))])
    first = first[first + WINDOW <= words.bounds[1:][words.doc[first]]]
    names = hash_runs(words.hash, first, first + WINDOW)
    doc = words.doc[first]
    return doc, words.start[first] - offsets[doc], words.end[first + WINDOW - 1] - offsets[doc], names


def _paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, first and last byte, name and buckets of a block's paragraphs,
    those that have a shingle."""
    words = find_words(data, offsets)
    marks, place, _ = shingles(words, SHINGLE)
    edge = _line_starts(data, words)
    long = np.diff(edge) >= SHINGLE
    first, last = edge[:-1][long], edge[1:][long]
    keys = np.zeros((len(first), BANDS), np.uint64)
    if len(first):
        spans = np.stack([np.searchsorted(place, first), np.searchsorted(place, last - SHINGLE + 1)], axis=1).ravel()
        for k, order in enumerate(_ORDERS):
            least = np.minimum.reduceat(np.append(marks * order, np.uint64(0)), spans)[::2]
            keys[:, k // ROWS] = mix(keys[:, k // ROWS] * np.uint64(31) + least + np.uint64(k))
    doc = words.doc[first]
    return doc, words.start[first] - offsets[doc], words.end[last - 1] - offsets[doc], hash_runs(words.hash, first, last), keys


def _found(docs: DataFrame, find: Callable, rows: Callable, schema: str) -> DataFrame:
    """What ``rows`` makes of the passages that ``find`` sees in each batch."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), []
            for row, data, offsets in byte_blocks(batch.column(1)):
                doc, *rest = find(data, offsets)
                found.append((ids[row + doc], *rest))
            if found:
                yield rows(*map(np.concatenate, zip(*found, strict=True)))

    return docs.mapInArrow(passages, schema)


def _window_rows(doc: np.ndarray, begin: np.ndarray, end: np.ndarray, name: np.ndarray) -> pa.RecordBatch:
    """One row per window.  A copy of an earlier document's window in the same
    batch has that document, the window's place there and a bucket of its own."""
    order = np.lexsort((begin, doc, name))
    fresh = np.append(True, name[order][1:] != name[order][:-1])[:len(name)]
    first = np.empty(len(name), np.int64)
    first[order] = order[fresh][np.cumsum(fresh) - 1]
    settled = doc > doc[first]
    key = np.where(settled, mix(doc.astype(np.uint64) + name), name)
    return pa.RecordBatch.from_arrays([
        pa.array(key.view(np.int64)), pa.array(name.view(np.int64)), pa.array(doc), pa.array(doc[first], mask=~settled),
        pa.array(begin[first].astype(np.int32), mask=~settled), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))], _COLUMNS)


def _met_windows(docs: DataFrame) -> DataFrame:
    """The windows that more than one document holds."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = Window.partitionBy("key")
    return saved(
        _found(docs, _windows, _window_rows, _SCHEMA).repartition(n, "key")
        .withColumns({"first": F.min("doc").over(bucket), "last": F.max("doc").over(bucket)})
        .filter("earlier IS NOT NULL OR first < last").drop("key", "first", "last"), "windows")


def _paragraph_rows(doc: np.ndarray, begin: np.ndarray, end: np.ndarray, name: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """One row per paragraph; only the first of equal ones has buckets."""
    fresh = np.zeros(len(name), bool)
    fresh[np.unique(name, return_index=True)[1]] = True
    ends = np.append(0, np.cumsum(fresh * keys.shape[1])).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array(name.view(np.int64)), pa.array(doc), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[fresh].ravel().view(np.int64)))], ["name", "doc", "begin", "end", "keys"])


def _look_up(rows: DataFrame, table: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` joined with ``table``, which has one row per key and the number
    ``n`` of rows that have it.

    A key with a large share of all rows never goes to a single task.
    """
    least = (table.agg(F.sum("n")).first()[0] or 0) / COMMON
    common = F.broadcast(table.filter(F.col("n") > least))
    rare = rows.join(common.select(on), on, "left_anti").join(table.filter(F.col("n") <= least), on)
    return rows.join(common, on).unionByName(rare).drop("n")


def _around(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The words next to the windows that begin at ``places`` (``doc, begin, n``),
    the nearest first: ``STARTS - 1`` on each side, null beyond the text."""

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.arange(STARTS - 1)
        for batch in batches:
            for doc, value, asked in zip(*batch.columns, strict=True):
                data = np.frombuffer(value.as_py().encode(), np.uint8)
                words = find_words(data, np.array([0, len(data)]))
                begin, n = asked.values.flatten()
                at = np.searchsorted(words.start, begin.to_numpy())[:, None]
                bounds = pa.array(np.arange(len(begin) + 1, dtype=np.int32) * len(steps))

                def lists(place: np.ndarray, values: np.ndarray, bounds: pa.Array = bounds) -> pa.Array:
                    place = place.ravel()
                    beyond = (place < 0) | (place >= len(values))
                    return pa.ListArray.from_arrays(bounds, pa.array(values[np.where(beyond, 0, place)], mask=beyond))

                before, after = at - 1 - steps, at + WINDOW + steps
                hashes = words.hash.view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(begin), doc.as_py())), begin, n, lists(before, hashes), lists(after, hashes),
                    lists(before, words.start.astype(np.int32)), lists(after, words.end.astype(np.int32))],
                    ["doc", "begin", "n", "before", "after", "starts", "ends"])

    asked = saved(places.groupBy("doc").agg(F.collect_list(F.struct("begin", "n")).alias("asked")), "window-places")
    return saved(docs.join(asked, "doc").select("doc", "text", "asked").mapInArrow(around, _AROUND)
                 .dropDuplicates(["doc", "begin"]), "around-windows")


def _copied(docs: DataFrame) -> DataFrame:
    """Spans that match an earlier document word for word."""
    met = _met_windows(docs)
    keepers = saved(
        met.groupBy("name").agg(F.min(F.struct(F.coalesce("earlier", "doc").alias("kept_in"), F.coalesce("at", "begin").alias("kept_at")))
                                .alias("keeper"), F.count("*").alias("n")).select("name", "keeper.*", "n"), "window-keepers")
    later = saved(_look_up(met.select("name", "doc", "begin", "end"), keepers, ["name"]).filter("doc > kept_in").drop("name"), "later-windows")
    # Only the ends of a run of windows can have equal words beside them that are in no window.
    run = Window.partitionBy("doc").orderBy("begin")
    ends = saved(
        later.withColumns({"opens": F.coalesce(F.lag("end").over(run) < F.col("begin"), F.lit(True)),
                           "closes": F.coalesce(F.lead("begin").over(run) > F.col("end"), F.lit(True))})
        .filter("opens OR closes"), "window-runs")
    around = _around(docs, ends.select("doc", "begin").union(ends.select("kept_in", "kept_at")).groupBy("doc", "begin").agg(F.count("*").alias("n")))
    kept = around.select(F.col("doc").alias("kept_in"), F.col("begin").alias("kept_at"), "n",
                         F.col("before").alias("kept_before"), F.col("after").alias("kept_after"))

    def grown(edge: str, places: str, own: str, other: str) -> Column:
        """The edge after the equal words next to it."""
        equal = F.zip_with(own, other, lambda a, b: F.coalesce(a == b, F.lit(False)))
        differs = F.array_position(equal, F.lit(False)).cast("int")
        count = F.when(differs == 0, F.size(own)).otherwise(differs - 1)
        return F.when(count > 0, F.get(places, count - 1)).otherwise(F.col(edge))

    wider = _look_up(ends.join(around.drop("n"), ["doc", "begin"]), kept, ["kept_in", "kept_at"]).select(
        "doc", F.when(F.col("opens"), grown("begin", "starts", "before", "kept_before")).otherwise(F.col("begin")).alias("begin"),
        F.when(F.col("closes"), grown("end", "ends", "after", "kept_after")).otherwise(F.col("end")).alias("end"), "kept_in")
    return later.select("doc", "begin", "end", "kept_in").union(wider)


def _repeated(paragraphs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Paragraphs outside the first document of their cluster."""
    names = (paragraphs.groupBy("name").agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
             .join(clusters.select(F.col("node").alias("name"), "component"), "name", "left")
             .select("name", "first", "copies", F.coalesce("component", "name").alias("cluster")))
    names = saved(names, "paragraph-names")
    keepers = saved(names.groupBy("cluster").agg(F.min("first").alias("kept_in"), F.count("*").alias("n")), "paragraph-keepers")
    named = saved(_look_up(names, keepers, ["cluster"]).select("name", "kept_in", F.col("copies").alias("n")), "kept-paragraphs")
    return _look_up(paragraphs.drop("keys"), named, ["name"]).filter("doc > kept_in").select("doc", "begin", "end", "kept_in")


def link_similar(marks: np.ndarray, size: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same sets as all pairs with a Jaccard similarity
    of at least ``similarity`` do, at most one fewer than there are sets.

    ``marks`` holds the distinct members of the sets, one set after the other,
    and ``size`` their numbers, at least 1.
    """
    _, marks = np.unique(marks, return_inverse=True)
    bounds = np.append(0, np.cumsum(size))
    held = np.zeros(len(marks), bool)
    left, rest, reached = np.arange(len(size)), marks, []
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(left):
        if reached:
            at = reached.pop()
        else:
            at, left, rest = left[0], left[1:], rest[size[left[0]]:]
            if not len(left):
                break
        own = marks[bounds[at]:bounds[at + 1]]
        held[own] = True
        both = np.add.reduceat(held[rest], np.cumsum(size[left]) - size[left], dtype=np.int64)
        held[own] = False
        near = both >= similarity * (size[at] + size[left] - both)
        if near.any():
            a.append(np.full(near.sum(), at))
            b.append(left[near])
            reached += left[near].tolist()
            rest, left = rest[np.repeat(~near, size[left])], left[~near]
    return np.concatenate(a), np.concatenate(b)


def _alike(docs: DataFrame, paragraphs: DataFrame, similarity: float) -> DataFrame:
    """Links between differing paragraphs that share a bucket and have a Jaccard
    similarity of at least ``similarity``, as far as they connect anything."""

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, held = [], []
            for value, spans in zip(batch.column(0), batch.column(1), strict=True):
                data = np.frombuffer(value.as_py().encode(), np.uint8)
                for span in spans.as_py():
                    own = data[span["begin"]:span["end"]]
                    names.append(span["name"])
                    held.append(np.unique(shingles(find_words(own, np.array([0, len(own)])), SHINGLE)[0]).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(held, pa.list_(pa.int64()))], ["name", "marks"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buckets follow each other; the last of a batch can go on in the next."""
        rest = None
        for batch in chain(batches, [None]):
            parts = [rows for rows in (rest, batch) if rows is not None and len(rows)]
            if not parts:
                continue
            rows = pa.concat_batches(parts)
            key, name = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            edge = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
            if batch is not None:
                rest, edge = rows.slice(int(edge[-2])), edge[:-1]
            held, size = rows.column(2).flatten().to_numpy(), rows.column(2).value_lengths().to_numpy().astype(np.int64)
            bounds = np.append(0, np.cumsum(size))
            found = [(np.empty(0, np.int64),) * 2]
            for first, last in zip(edge[:-1], edge[1:], strict=True):
                a, b = link_similar(held[bounds[first]:bounds[last]], size[first:last], similarity)
                found.append((name[first + a], name[first + b]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["a", "b"])

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = Window.partitionBy("key")
    shared = saved(
        paragraphs.select("name", F.explode("keys").alias("key")).repartition(n, "key")
        .withColumns({"least": F.min("name").over(bucket), "most": F.max("name").over(bucket)})
        .filter("least < most").select("key", "name").distinct(), "paragraph-buckets")
    # Written first, so that Spark knows how few documents are asked for and
    # can pick their texts by key before it shuffles them.
    example = saved(paragraphs.join(shared.select("name").distinct(), "name", "left_semi")
                    .groupBy("name").agg(F.min(F.struct("doc", "begin", "end")).alias("at"))
                    .groupBy("at.doc").agg(F.collect_list(F.struct("name", "at.begin", "at.end")).alias("spans")), "paragraph-places")
    asked = saved(example.select("doc"), "paragraph-documents")
    marked = saved(docs.join(asked, "doc", "left_semi").join(example, "doc").select("text", "spans")
                   .mapInArrow(marks, "name long, marks array<long>").dropDuplicates(["name"]), "paragraph-marks")
    return (shared.join(marked, "name").select("key", "name", "marks").repartition(n, "key").sortWithinPartitions("key")
            .mapInArrow(links, "a long, b long").distinct())


def shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``(key, begin, end, kept_in)``: byte spans of passages to remove, and the
    first document of their cluster, which keeps them.  Spans may overlap.

    Case does not count.  Null and empty texts and those of fewer than five words
    have no passages; rows
    with a null key take no part.  Rows that share a key must share their
    text, and don't remove each other's passages.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text")).filter("doc IS NOT NULL")
    windows = _copied(docs)
    paragraphs = saved(_found(docs, _paragraphs, _paragraph_rows, "name long, doc long, begin int, end int, keys array<long>"), "paragraphs")
    clusters = components(_alike(docs, paragraphs, similarity), "paragraph-clusters")
    return windows.union(_repeated(paragraphs, clusters)).withColumnRenamed("doc", key)


def remove_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``docs`` with the spans of ``shared_passages`` cut out of their texts.

    Texts without shared passages stay as they are, null texts too.  All rows
    and columns stay; a text can become blank.
    """
    with intermediate_tables(docs.sparkSession):
        found = shared_passages(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "id", "text", similarity)
        spans = saved(found.groupBy("id").agg(F.collect_set(F.struct("begin", "end")).alias("spans")), "passage-spans", lasting=True)
    names = docs.columns
    at = names.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (rows.slice(at, ROWS_AT_ONCE) for rows in batches for at in range(0, len(rows), ROWS_AT_ONCE)):
            columns = batch.column(0).flatten()
            texts = columns[at].to_pylist()
            for row, spans in enumerate(batch.column(1)):
                if spans.is_valid and texts[row] is not None:
                    data = np.frombuffer(texts[row].encode(), np.uint8)
                    begin, end = (np.asarray(x) for x in spans.values.flatten())
                    change = np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
                    texts[row] = data[np.cumsum(change)[:len(data)] == 0].tobytes().decode()
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.struct("*").alias("doc"), F.col(key).cast("long").alias("id"))
    return rows.join(spans, "id", "left").select("doc", "spans").mapInArrow(cut, docs.schema)
