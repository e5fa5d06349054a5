"""Score texts with a class-based bigram model trained on part of the corpus.

Words fall into classes, and a word's probability is that of its class after
the class before it, times the word's share in its class.  The classes come
from exchange clustering, which moves words to where they raise the training
text's likelihood most:

1. The most frequent words are exchanged one at a time on the driver.  Their
   table of neighbours has a fixed size, whatever the corpus.
2. Every other word joins the class that suits its neighbours best.
3. All words are compared with all classes again, now by all their neighbours.

The vocabulary grows with the corpus and is never collected.  Texts are stored
as blocks of word numbers with the block's own dictionary.  A block sends its
words to buckets, one row for each range of word hashes; the bucket adds up
what all blocks know of a word and answers each block with the word's class
and count.  Frequent words are summed in their block first.

Each class keeps back some probability, by absolute discounting, for words that
the training texts do not hold; all of those count as one unknown word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeframe.llm.words import byte_blocks, find_words
from cubeframe.session import intermediate_tables, saved

CLASSES = 32  # class 0 holds the end of a text alone
UNKNOWN = CLASSES  # stands for "no class"
SEEDS = 512  # frequent words exchanged one at a time
BLOCK_TOKENS = 2_000_000  # a longer text is a block of its own
BUCKET_WORDS = 150_000  # dictionary entries of all blocks that meet in one bucket
END = np.uint64(0)  # stands for a text's end among the word hashes
PRIOR = 20.0  # weight of a class's overall share when it follows a rarely seen class

BLOCK = "train array<boolean>, sizes binary, ids binary, words binary, counts binary, n_words long"
MESSAGE = ("bucket int, block long, words binary, counts binary, held binary, n_slots binary, slots binary, "
           "seen binary, matrix array<long>")


def _array(value, kind) -> np.ndarray:
    return np.frombuffer(value.as_py() if isinstance(value, pa.Scalar) else value, kind)


def text_blocks(docs: DataFrame, train: Column, key: str, text: str) -> DataFrame:
    """Texts as numbers into the dictionary of their block, ends included."""
    kind = docs.schema[key].dataType.simpleString()

    def block(held: list[tuple]) -> pa.RecordBatch:
        keys, flags, hashes, sizes = zip(*held, strict=True)
        keys, flags, sizes = pa.concat_arrays(keys), pa.concat_arrays(flags), np.concatenate(sizes)
        words, ids = np.unique(np.concatenate(hashes), return_inverse=True)
        used = np.repeat(flags.to_numpy(zero_copy_only=False).astype(bool), sizes)
        counts = np.bincount(ids[used], minlength=len(words))
        ends = pa.array([0, len(keys)], pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.ListArray.from_arrays(ends, keys), pa.ListArray.from_arrays(ends, flags),
            *[pa.array([a.tobytes()], pa.binary()) for a in (
                sizes.astype(np.int64), ids.astype(np.uint32), words, counts.astype(np.uint32))],
            pa.array([len(words)])], ["keys", "train", "sizes", "ids", "words", "counts", "n_words"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for first, data, offsets in byte_blocks(batch.column(2)):
                found = find_words(data, offsets)
                n = len(offsets) - 1
                held.append((batch.column(0).slice(first, n), batch.column(1).slice(first, n),
                             np.insert(found.hash, found.bounds[1:], END), np.diff(found.bounds) + 1))
                size += len(found.hash) + n
                if size >= BLOCK_TOKENS:
                    yield block(held)
                    held, size = [], 0
        if held:
            yield block(held)

    return (docs.select(F.col(key), F.coalesce(train, F.lit(False)), F.col(text).cast("string"))
            .mapInArrow(encode, f"keys array<{kind}>, {BLOCK}")
            .withColumn("block", F.monotonically_increasing_id()))


def _pairs(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring words of the block's training texts; an end precedes each text."""
    # Half the memory, unless a block has so many words that their slots need more.
    ids = _array(row["ids"], np.uint32).astype(np.int32 if row["n_words"].as_py() < 1 << 24 else np.int64)
    used = np.repeat(np.array(row["train"].as_py(), bool), _array(row["sizes"], np.int64))
    before = np.append(np.searchsorted(_array(row["words"], np.uint64), END).astype(ids.dtype), ids[:-1])
    return before[used], ids[used]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _messages(row: dict, classes: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """What a block knows of its words, by bucket: how often each is followed
    and preceded by each class.  The last row has the transitions of classes."""
    words, counts = _array(row["words"], np.uint64), _array(row["counts"], np.uint32)
    before, here = _pairs(row)
    left, right = classes[before], classes[here]
    keys = np.concatenate([(here * 2 * CLASSES + left)[left < CLASSES],
                           (before * 2 * CLASSES + CLASSES + right)[right < CLASSES]])
    keys, seen = np.unique(keys, return_counts=True)
    owner, slots = np.divmod(keys, 2 * CLASSES)
    n_slots = np.bincount(owner, minlength=len(words)).astype(np.uint8)
    edges = np.searchsorted(words, _bounds(buckets))
    cuts = np.searchsorted(owner, edges)
    known = (left < CLASSES) & (right < CLASSES)
    matrix = np.bincount(left[known] * CLASSES + right[known], minlength=CLASSES ** 2)
    parts = [(words, edges), (counts, edges), (classes.astype(np.uint8), edges), (n_slots, edges),
             (slots.astype(np.uint8), cuts), (seen.astype(np.uint32), cuts)]
    filled = np.flatnonzero(np.diff(edges))
    yield pa.RecordBatch.from_arrays([
        pa.array(np.append(filled, -1), pa.int32()), pa.array([row["block"].as_py()] * (len(filled) + 1), pa.int64()),
        *[pa.array([a[at[b]:at[b + 1]].tobytes() for b in filled] + [None], pa.binary()) for a, at in parts],
        pa.array([None] * len(filled) + [matrix], pa.list_(pa.int64()))],
        ["bucket", "block", "words", "counts", "held", "n_slots", "slots", "seen", "matrix"])


def _bounds(buckets: int) -> np.ndarray:
    """Word hashes where buckets begin, and the greatest one as the last bound."""
    return np.array([(i << 64) // buckets for i in range(buckets)] + [2 ** 64 - 1], np.uint64)


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A bucket's distinct words, which of them each entry is, and their counts."""
    words, place = np.unique(_joined(table, "words", np.uint64), return_inverse=True)
    return words, place, np.bincount(place, _joined(table, "counts", np.uint32), len(words)).astype(np.int64)


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def count_words(blocks: DataFrame, buckets: int, seeds: int) -> tuple[dict[str, int], list[int]]:
    """Training tokens, distinct words, words seen once and twice; and the
    hashes of the most frequent words, at most ``seeds``."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, counts = _array(row["words"], np.uint64), _array(row["counts"], np.uint32)
            edges = np.searchsorted(words, _bounds(buckets))
            filled = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays([
                pa.array(filled, pa.int32()),
                *[pa.array([a[edges[b]:edges[b + 1]].tobytes() for b in filled], pa.binary()) for a in (words, counts)]],
                ["bucket", "words", "counts"])

    def add(table: pa.Table) -> pa.Table:
        words, _, counts = _merged(table)
        top = np.lexsort((words, -counts))[:seeds]
        top = top[counts[top] > 0]
        sums = [counts.sum(), (counts > 0).sum(), (counts == 1).sum(), (counts == 2).sum()]
        return pa.table({
            "tokens": pa.array([sums[0]]), "distinct": pa.array([sums[1]]), "once": pa.array([sums[2]]),
            "twice": pa.array([sums[3]]),
            "top": pa.array([[{"n": int(counts[i]), "word": int(words[i].astype(np.int64))} for i in top]],
                            pa.list_(pa.struct([("n", pa.int64()), ("word", pa.int64())])))})

    found = saved(blocks.select("words", "counts").mapInArrow(split, "bucket int, words binary, counts binary")
                  .groupBy("bucket").applyInArrow(add, "tokens long, distinct long, once long, twice long, "
                                                       "top array<struct<n: long, word: long>>"), "word-counts")
    names = ["tokens", "distinct", "once", "twice"]
    totals = found.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names]).first().asDict()
    # At most ``seeds`` words reach the driver.
    top = (found.select(F.explode("top").alias("t")).select("t.*").orderBy(F.col("n").desc(), "word").limit(seeds)
           .collect())
    return totals, [row["word"] for row in top]


def seed_neighbours(blocks: DataFrame, seeds: np.ndarray) -> np.ndarray:
    """How often each of the seed words (sorted hashes) follows each other one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(seeds) ** 2, np.int64)
        for row in _rows(batches):
            number = _seed_numbers(_array(row["words"], np.uint64), seeds)
            before, here = (number[side] for side in _pairs(row))
            both = (before >= 0) & (here >= 0)
            total += np.bincount(before[both].astype(np.int64) * len(seeds) + here[both], minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])

    # At most one row for each pair of seed words.
    found = (blocks.select("train", "sizes", "ids", "words", "n_words").mapInArrow(count, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros(len(seeds) ** 2, np.int64)
    table[found["pair"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return table.reshape(len(seeds), len(seeds))


def _seed_numbers(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    place = np.minimum(np.searchsorted(seeds, words), len(seeds) - 1)
    return np.where(seeds[place] == words, place, -1)


def _self_log(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(follows: np.ndarray, classes: np.ndarray, sweeps: int = 20) -> np.ndarray:
    """Move words, one at a time, to the class that raises the likelihood most.

    ``follows[v, w]`` counts w after v.  Words of class 0 stay; the others may
    join classes 1 to ``CLASSES - 1``.  Ends when a sweep moves no word.
    """
    classes = classes.copy()
    member = np.eye(CLASSES)[classes]
    table = member.T @ follows @ member
    for _ in range(sweeps):
        moved = False
        for w in np.flatnonzero(classes):
            old, own = classes[w], follows[w, w]
            member[w] = 0
            left, right = follows[:, w] @ member, follows[w] @ member
            table[:, old] -= left
            table[old] -= right
            table[old, old] -= own
            diagonal = np.diag(table)
            gain = (_self_log(table + left[:, None]) - _self_log(table)).sum(0)
            gain += (_self_log(table + right) - _self_log(table)).sum(1)
            gain += (_self_log(diagonal + left + right + own) - _self_log(diagonal + left)
                     - _self_log(diagonal + right) + _self_log(diagonal))
            for total, more in ((table.sum(1) + left, right.sum() + own), (table.sum(0) + right, left.sum() + own)):
                gain -= _self_log(total + more) - _self_log(total)
            new = 1 + int(np.argmax(gain[1:]))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            moved |= new != old
            classes[w], member[w, new] = new, 1
            table[:, new] += left
            table[new] += right
            table[new, new] += own
        if not moved:
            break
    return classes


def _affinity(table: np.ndarray) -> np.ndarray:
    """How much likelier classes follow each other than by chance, as logs."""
    chance = np.outer(table.sum(1), table.sum(0)) / max(table.sum(), 1)
    return np.log((table + 1) / (chance + 1))


def choose_classes(messages: DataFrame, table: np.ndarray) -> DataFrame:
    """``(block, bucket, classes, counts)``: the class of every word by all its
    neighbours, and its training count, for each block that has the word.
    ``members``, in one row of each bucket, counts the bucket's words by class.

    ``table`` counts the present transitions of classes.  A word is taken out
    of its present class before that is compared with the others.
    """
    affinity, chance = _affinity(table), np.outer(table.sum(1), table.sum(0)) / max(table.sum(), 1)

    def choose(rows: pa.Table) -> pa.Table:
        words, place, counts = _merged(rows)
        held = np.full(len(words), UNKNOWN)
        held[place] = _joined(rows, "held", np.uint8)
        owner = np.repeat(place, _joined(rows, "n_slots", np.uint8))
        near = np.bincount(owner * 2 * CLASSES + _joined(rows, "slots", np.uint8), _joined(rows, "seen", np.uint32),
                           len(words) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
        left, right = near[:, :CLASSES], near[:, CLASSES:]
        score = left @ affinity + right @ affinity.T
        placed = np.flatnonzero(held < UNKNOWN)
        now = held[placed]
        without = [(left[placed], table[:, now].T, chance[:, now].T), (right[placed], table[now], chance[now])]
        score[placed, now] = sum((own * np.log((np.maximum(have - own, 0) + 1) / (due + 1))).sum(1)
                                 for own, have, due in without)
        chosen = np.where(counts > 0, 1 + np.argmax(score[:, 1:], axis=1), UNKNOWN)
        chosen[words == END] = 0
        sizes = [len(w) // 8 for w in rows.column("words").to_pylist()]
        ends = np.cumsum([0, *sizes])
        answers = [(chosen.astype(np.uint8)[place], "classes"), (counts[place], "counts")]
        members = np.bincount(chosen, minlength=UNKNOWN + 1)
        return pa.table({"block": rows.column("block"), "bucket": rows.column("bucket"), **{
            name: pa.array([a[x:y].tobytes() for x, y in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
            for a, name in answers},
            "members": pa.array([members] + [None] * (len(rows) - 1), pa.list_(pa.int64()))})

    return (messages.filter("bucket >= 0").groupBy("bucket")
            .applyInArrow(choose, "block long, bucket int, classes binary, counts binary, members array<long>"))


def _answered(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Blocks with the answers to all their words, as lists in bucket order."""
    lists = answers.groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "classes", "counts"))).alias("answers"))
    return blocks.join(lists.select("block", "answers.classes", "answers.counts")
                       .withColumnRenamed("counts", "totals"), "block")


def _total(tables: DataFrame, name: str = "matrix", shape: tuple[int, ...] = (CLASSES, CLASSES)) -> np.ndarray:
    """Sum of a column of equally long lists; their length is fixed, whatever the corpus."""
    cells = tables.select(F.posexplode(name).alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect()
    table = np.zeros(shape)
    for row in cells:
        table.flat[row["at"]] = row["n"]
    return table


def cluster_words(blocks: DataFrame, buckets: int, seeds: int, rounds: int, frequent: list[int]) -> DataFrame:
    """Classes and counts of all words, for every block; see ``choose_classes``."""
    frequent = np.array(frequent, np.int64).astype(np.uint64)
    rank = {int(word): i for i, word in enumerate(frequent)}
    hashes = np.sort(frequent)
    start = np.array([0 if word == END else 1 + rank[int(word)] % (CLASSES - 1) for word in hashes], np.int64)
    found = exchange(seed_neighbours(blocks, hashes), start) if len(hashes) else start

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            number = _seed_numbers(_array(row["words"], np.uint64), hashes) if len(hashes) else None
            classes = np.full(row["n_words"].as_py(), UNKNOWN) if number is None else np.where(
                number < 0, UNKNOWN, found[number])
            yield from _messages(row, classes.astype(np.int32), buckets)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield from _messages(row, _joined_list(row["classes"], np.uint8).astype(np.int32), buckets)

    def classes_from(messages: DataFrame) -> DataFrame:
        with intermediate_tables(blocks.sparkSession):
            messages = saved(messages, "class-contexts")
            return saved(choose_classes(messages, _total(messages.filter("bucket < 0"))), "word-classes", lasting=True)

    answers = classes_from(blocks.drop("keys").mapInArrow(first, MESSAGE))
    for _ in range(rounds):
        answers = classes_from(_answered(blocks.drop("keys"), answers).mapInArrow(again, MESSAGE))
    return answers


def _joined_list(value: pa.Scalar, kind) -> np.ndarray:
    return np.frombuffer(b"".join(value.as_py()), kind)


def _transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Transition tables of texts given as class sequences; an end precedes each."""
    for batch in batches:
        for _, here, _ in byte_blocks(batch.column("classes")):
            pairs = np.append(0, here[:-1]).astype(np.int64) * CLASSES + here
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.bincount(pairs, minlength=CLASSES ** 2)], pa.list_(pa.int64()))], ["matrix"])


def transition_scores(table: np.ndarray, members: np.ndarray, discount: float) -> np.ndarray:
    """log10 of what the step from one class to the next adds to a text's score.

    For known words, the class's share among all words is taken off, since the
    word adds its own discounted count.  The last row follows an unknown word;
    the last column is the probability of an unknown word itself, which every
    class emits with what the discount of its ``members`` has freed.
    """
    total = table.sum()
    if not total:
        return np.zeros((CLASSES + 1, CLASSES + 1))
    size = table.sum(0)
    prior = size / total
    step = np.vstack([(table + PRIOR * prior) / (table.sum(1, keepdims=True) + PRIOR), prior])
    used = size > 0
    scores = np.zeros((CLASSES + 1, CLASSES + 1))
    scores[:, :-1][:, used] = np.log10(step[:, used] / size[used])
    scores[:, -1] = np.log10(step[:, used] @ (discount * members[used] / size[used]))
    return scores


def score_texts(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text",
                seeds: int = SEEDS, rounds: int = 1) -> DataFrame:
    """Score every text with the model of the texts for which ``train`` is true.

    Tokens are lower-cased words (A-Z only) and one end for each text.
    Returns ``key``, ``n_tokens``, ``n_known`` (tokens that the training texts
    hold), ``train_tokens`` (the same number in each row), ``base_score`` and
    ``score``.  Both scores are log10 probabilities of the whole text: the
    first by single words with add-one smoothing, the second by the model.

    Null and empty texts are an end alone.  A null ``train`` counts as false.
    Repeated rows and null keys are scored like any other.  Without training
    texts every token is unknown, with probability 1.  An empty table gives no
    rows.
    """
    kind = docs.schema[key].dataType.simpleString()
    with intermediate_tables(docs.sparkSession):
        blocks = saved(text_blocks(docs, train, key, text), "text-blocks")
        entries = blocks.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
        buckets = 1 + entries // BUCKET_WORDS
        totals, frequent = count_words(blocks, buckets, seeds)
        tokens, distinct, once, twice = (totals[c] for c in ("tokens", "distinct", "once", "twice"))
        answers = cluster_words(blocks, buckets, seeds, rounds, frequent)
        discount = once / (once + 2 * twice) if once and twice else 0.5
        rest = np.log10(tokens + distinct + 1)

        def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                classes, counts = _joined_list(row["classes"], np.uint8), _joined_list(row["totals"], np.int64)
                ids, sizes = _array(row["ids"], np.uint32), _array(row["sizes"], np.int64)
                first = np.cumsum(sizes) - sizes
                share = np.log10(np.where(counts > 0, counts - discount, 1))
                ends = np.append(first, len(ids)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    row["keys"].values, row["train"].values, pa.array(sizes), pa.array(np.add.reduceat(counts[ids] > 0, first, dtype=np.int64)),
                    pa.array(np.add.reduceat((np.log10(counts + 1) - rest)[ids], first)),
                    pa.array(np.add.reduceat(share[ids], first)),
                    pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(classes[ids])])],
                    ["key", "train", "n_tokens", "n_known", "base_score", "share", "classes"])

        coded = saved(_answered(blocks, answers).mapInArrow(
            code, f"key {kind}, train boolean, n_tokens long, n_known long, base_score double, share double, classes binary"),
            "class-sequences", lasting=True)
        sizes = _total(answers, "members", (UNKNOWN + 1,))[:CLASSES]
        table = transition_scores(_total(coded.filter("train").mapInArrow(_transitions, "matrix array<long>")), sizes, discount)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, here, offsets in byte_blocks(batch.column("classes")):
                rows = batch.slice(first, len(offsets) - 1)
                before = np.append(0, here[:-1])
                steps = np.add.reduceat(table[before, here], offsets[:-1])
                yield pa.RecordBatch.from_arrays([
                    *[rows.column(c) for c in ("key", "n_tokens", "n_known")], pa.array(np.full(len(rows), tokens)),
                    rows.column("base_score"), pa.array(steps + rows.column("share").to_numpy())],
                    [key, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return coded.mapInArrow(score, f"`{key}` {kind}, n_tokens long, n_known long, train_tokens long, "
                                   "base_score double, score double")


