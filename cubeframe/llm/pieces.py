"""N-best segmentations of whole texts into SentencePiece pieces.

The pieces of a text form a lattice.  A forward Viterbi pass gives the best
score up to every position; a backward A* search from the end uses these
scores as its heuristic.  As they are exact, complete segmentations come out in
the order of their scores.

No piece crosses from a word into the space before the next, so the lattice of
a text is a chain of word lattices.  Each worker searches the lattice of a
word once; the n best segmentations of a text are those with the smallest sums
of losses over its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush, nsmallest
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cubeframe.llm.words import byte_blocks, hash_spans

FILE = "piece_bpe_32k.model"
#: Words a worker remembers; it starts afresh beyond, which changes no result.
REMEMBERED = 1_500_000


def model_file(folder: str | None = None) -> str:
    """The model's path in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE)


class Lattice:
    """Pieces with their log probabilities.

    A byte-pair model holds no probabilities but pieces in the order of their
    merges.  That order follows frequency, so a piece of rank r gets -ln(r + 1),
    as Zipf's law has it.  Characters that are no piece are spelled in bytes.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.strings = [b""] * len(model)
        self.bytes = [0] * 256
        self.pieces: dict[str, tuple[int, float]] = {}
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.strings[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i)):
                text = piece.replace("▁", " ")
                self.pieces[text] = i, -log(len(self.pieces) + 2)
                self.strings[i] = text.encode()
        self.longest = max(map(len, self.pieces))
        self.byte_score = -log(len(model)) - 1

    def best(self, text: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations with their scores, best first; fewer if
        there are no more.  Of equal scores either may come first."""
        size, pieces, longest = len(text), self.pieces, self.longest
        score = [0.0] + [-1e300] * size
        into: list[list[tuple[int, float, list[int]]]] = [[] for _ in range(size + 1)]
        for a in range(size):
            here = score[a]
            for b in range(a + 1, min(size, a + longest) + 1):
                found = pieces.get(text[a:b])
                if found:
                    value, ids = found[1], [found[0]]
                elif b == a + 1:
                    ids = [self.bytes[x] for x in text[a].encode()]
                    value = self.byte_score * len(ids)
                else:
                    continue
                into[b].append((a, value, ids))
                if here + value > score[b]:
                    score[b] = here + value
        done: list[tuple[float, list[int]]] = []
        agenda: list = [(-score[size], 0, size, 0.0, None)]
        pushed = 0
        while agenda and len(done) < n:
            total, _, at, behind, path = heappop(agenda)
            if not at:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                done.append((-total, ids))
                continue
            for a, value, ids in into[at]:
                pushed += 1
                heappush(agenda, (-(score[a] + value + behind), pushed, a, value + behind, (ids, path)))
        return done


class Segmenter:
    """The ``n`` best segmentations of the texts of a block."""

    def __init__(self, path: str, n: int):
        self.lattice, self.n = Lattice(path), n
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, np.uint64)  # sorted word hashes
        self.first = self.count = np.empty((0, self.n), np.int64)  # spans in ids, by rank
        self.score = np.empty((0, self.n))
        self.ids = np.empty(0, np.uint16 if len(self.lattice.strings) <= 1 << 16 else np.uint32)

    def learn(self, keys: np.ndarray, words: list[str]) -> None:
        count, score = np.zeros((len(words), self.n), np.int64), np.full((len(words), self.n), -np.inf)
        ids: list[int] = []
        for w, word in enumerate(words):
            for k, (value, own) in enumerate(self.lattice.best(word, self.n)):
                count[w, k], score[w, k] = len(own), value
                ids += own
        first = len(self.ids) + np.cumsum(count).reshape(count.shape) - count
        self.ids = np.concatenate([self.ids, np.array(ids, self.ids.dtype)])
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.first, self.count, self.score = (
            np.insert(old, place, new, axis=0) for old, new in ((self.first, first), (self.count, count), (self.score, score)))

    def _gather(self, rows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        count = self.count[rows, ranks]
        picks = np.arange(count.sum()) + np.repeat(self.first[rows, ranks] - (np.cumsum(count) - count), count)
        return self.ids[picks]

    def segment(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """``(document, rank, score, ids)``, every document's best first."""
        # A text counts as if a space stood before it.
        full = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[full], 32)
        offsets = offsets + np.searchsorted(full, np.arange(len(offsets)))
        space = data == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[offsets[full]] = True
        start = np.flatnonzero(begins)
        length = np.diff(np.append(start, len(data)))
        bounds = np.searchsorted(start, offsets)
        if len(start):
            keys, example, word = np.unique(hash_spans(data, length), return_index=True, return_inverse=True)
            if len(self.keys) > REMEMBERED:
                self.forget()
            new = ~np.isin(keys, self.keys, assume_unique=True)
            if new.any():
                spans = zip(start[example[new]].tolist(), length[example[new]].tolist(), strict=True)
                self.learn(keys[new], [data[a:a + n].tobytes().decode() for a, n in spans])
            rows = np.searchsorted(self.keys, keys)[word]
        for d in range(len(offsets) - 1):
            own = rows[bounds[d]:bounds[d + 1]] if len(start) else np.empty(0, np.int64)
            for rank, (loss, changes) in enumerate(self._choices(own), 1):
                ranks = np.zeros(len(own), np.int64)
                for at, k in changes:
                    ranks[at] = k
                yield d, rank, float(self.score[own, 0].sum() - loss), self._gather(own, ranks)

    def _choices(self, own: np.ndarray) -> list[tuple[float, tuple[tuple[int, int], ...]]]:
        """The n smallest sums of losses and the words that differ from their best.

        Only the n - 1 words with the smallest losses can take part: a choice
        with any other word is behind at least n others.
        """
        best: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        if self.n < 2 or not len(own):
            return best
        loss = self.score[own, 0] - self.score[own, 1]
        near = np.argpartition(loss, self.n - 2)[:self.n - 1] if len(own) >= self.n else np.arange(len(own))
        for at in near.tolist():
            values = self.score[own[at]]
            more = [(total + float(values[0] - values[k]), (*changes, (at, k)))
                    for total, changes in best for k in range(1, self.n) if np.isfinite(values[k])]
            best = nsmallest(self.n, best + more)
        return best


@lru_cache(maxsize=1)
def segmenter(path: str, n: int) -> Segmenter:
    """The worker's segmenter; it outlives a task, so later tasks know its words."""
    return Segmenter(path, n)


def encode_pieces(docs: DataFrame, model: str, n: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, rank, score, ids)``: the ``n`` best segmentations per row.

    ``ids`` are little-endian unsigned 32-bit piece ids.  Null and empty texts have one segmentation without pieces;
    texts with fewer segmentations than ``n`` have fewer rows.  Repeated rows
    are repeated.
    """
    kind = docs.schema[key].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = segmenter(model, n)
        for batch in batches:
            for first, data, offsets in byte_blocks(batch.column(1)):
                doc, rank, score, ids = zip(*cut.segment(data, offsets), strict=True)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.array(doc) + first)), pa.array(rank, pa.int32()), pa.array(score),
                    pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())], [key, "rank", "score", "ids"])

    return (docs.select(F.col(key), F.col(text).cast("string"))
            .mapInArrow(encoded, f"`{key}` {kind}, rank int, score double, ids binary"))


def decode_pieces(rows: DataFrame, model: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text of every row's piece ids; null ids give null."""
    rows = rows.drop(name)
    names, at = rows.columns, rows.columns.index(ids)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = segmenter(model, 2).lattice.strings
        length = np.array(list(map(len, strings)))
        first, pool = np.cumsum(length) - length, np.frombuffer(b"".join(strings), np.uint8)

        def text(value: bytes | None) -> bytes | None:
            if value is None:
                return None
            own = np.frombuffer(value, "<u4")
            count = length[own]
            picks = np.arange(count.sum()) + np.repeat(first[own] - (np.cumsum(count) - count), count)
            return pool[picks][1:].tobytes()  # without the space before the text

        for batch in batches:
            texts = pa.array([text(x.as_py()) for x in batch.column(at)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.string())], [*names, name])

    return rows.mapInArrow(decoded, StructType([*rows.schema, StructField(name, StringType())]))
