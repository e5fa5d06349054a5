"""Quality rules on repetition inside a text, from a suffix array of its words.

Neighbours in the suffix array share the longest runs of words, so the
common-prefix lengths between them give every maximal repeated run.  The runs
of at least ``min_run`` words are marked in the text; a text is rejected if
the marks cover too large a fraction of its words or if one run is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cubeframe.llm.words import Words, byte_blocks, find_words, mix

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]


def repeated_runs(words: Words) -> np.ndarray:
    """For each word, the length of the longest run from it that its document
    holds twice or more.

    The suffix array of all words of a block comes from sorting by the first
    word, then by pairs of ranks of twice the length, where only runs that are
    still tied are sorted again.  Words of two documents are never equal.
    """
    n = len(words.hash)
    longest = np.zeros(n + 1, np.int64)
    if n < 2:
        return longest[:n]
    _, group, size = np.unique(mix(words.hash + mix(words.doc.astype(np.uint64))), return_inverse=True, return_counts=True)
    rank = np.append((np.cumsum(size) - size)[group], -1)
    tied = np.flatnonzero(size[group] > 1)
    levels = [rank]
    while len(tied):
        ahead = 1 << len(levels) - 1
        rank = rank.copy()
        key = levels[-1][tied] * (n + 1) + levels[-1][np.minimum(tied + ahead, n)] + 1
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        old = key // (n + 1)
        place = np.arange(len(tied))
        fresh = np.append(True, key[1:] != key[:-1])
        start = np.flatnonzero(fresh)
        within = place - np.searchsorted(old, old)
        size = np.diff(np.append(start, len(tied)))
        rank[tied] = old + np.repeat(within[start], size)
        levels.append(rank)
        tied = tied[np.repeat(size > 1, size)]
    suffixes = np.argsort(rank[:n])
    alike = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    here, there = suffixes[alike], suffixes[alike + 1]
    a, b = here.copy(), there.copy()
    for power in reversed(range(len(levels))):
        equal = levels[power][a] == levels[power][b]
        a[equal] += 1 << power
        b[equal] += 1 << power
    np.maximum.at(longest, here, a - here)
    np.maximum.at(longest, there, b - there)
    return longest[:n]


def _covered(run: np.ndarray, least: int, words: Words) -> np.ndarray:
    """Per document, the words inside runs of at least ``least`` words."""
    first = np.flatnonzero(run >= least)
    change = np.bincount(first, minlength=len(run) + 1) - np.bincount(first + run[first], minlength=len(run) + 1)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
    return inside[words.bounds[1:]] - inside[words.bounds[:-1]]


def _lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def repetition_counts(docs: DataFrame, text: str = "text", min_run: int = 10) -> DataFrame:
    """Add counts of words, symbols, repeated lines and repeated runs to every row.

    ``n_repeat_words`` are words in three-word windows found twice or more,
    ``n_covered_words`` words in repeated runs of at least ``min_run`` words.
    All counts are 0 for null and blank texts.  Existing columns with the new
    names are replaced.
    """
    docs = docs.drop(*COUNTS)
    names = docs.columns

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).flatten()[names.index(text)].cast(pa.string())
            for first, data, offsets in byte_blocks(texts):
                words = find_words(data, offsets, fold_case=False)
                run = repeated_runs(words)
                own = [t or "" for t in texts.slice(first, len(offsets) - 1).to_pylist()]
                longest = np.zeros(len(own), np.int64)
                np.maximum.at(longest, words.doc, run)
                columns = [
                    np.diff(words.bounds),
                    [len(t) - sum(map(t.count, _SPACES)) for t in own],
                    [sum(map(t.count, SYMBOLS)) for t in own],
                    [_lines(t) for t in own],
                    _covered(np.minimum(run, 3), 3, words),
                    _covered(run, min_run, words),
                    longest]
                rows = batch.slice(first, len(own))
                yield pa.RecordBatch.from_arrays(
                    [*rows.column(0).flatten(), *(pa.array(c, pa.int64()) for c in columns)], [*names, *COUNTS])

    schema = StructType([*docs.schema, *(StructField(name, LongType()) for name in COUNTS)])
    return docs.select(F.struct("*").alias("doc")).mapInArrow(counted, schema)


def judge_repetition(docs: DataFrame, text: str = "text", min_words: int = 50, min_run: int = 10,
                     max_covered: float = 0.3, max_run: int = 50) -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to every row.

    The base rule fails texts of fewer than ``min_words`` words and texts with
    more than half of their words in repeated three-word windows.  Of the rest,
    a text is kept if repeated runs of at least ``min_run`` words cover at most
    ``max_covered`` of its words and none is longer than ``max_run`` words.
    Words in such runs are in repeated windows too, so ``max_covered`` only
    matters if it is well below one half.
    Null and blank texts fail.
    """
    counts = repetition_counts(docs.drop("base_failed", "kept"), text, min_run)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fine = (F.col("n_covered_words") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_run)
    return counts.withColumns({"base_failed": failed, "kept": ~failed & fine})
