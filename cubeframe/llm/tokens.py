"""Token ids of whole texts from a word-level tokenizer file.

The tokenizer lower-cases, drops white space and never merges across it, so
the ids of a text are the ids of its words in order.  Each worker keeps the
ids of words it has met, and the tokenizers library encodes only new words.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np

from cubeframe.llm.words import find_words

FILE = "word_bpe_49k.json"
#: Words a worker remembers; it starts afresh beyond, which changes no result.
REMEMBERED = 2_000_000
_LATIN = re.compile("[a-zß-öø-ÿ]+").fullmatch


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's path in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE)


class Encoder:
    """Ids of all texts of a block, see ``words.byte_blocks``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = Tokenizer.from_file(path)
        self.merges.normalizer = None
        self.merges.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, np.uint64)  # sorted word hashes
        self.first = self.count = np.empty(0, np.int64)  # their spans in ids
        self.ids = np.empty(0, np.uint32)

    def _plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of words of Latin letters, encoded in one call.

        Such a word in lower case needs no normalising and is never cut before
        merging; its last token carries the end-of-word mark.
        """
        text = " ".join(words)
        ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids if text else [], np.uint32)
        ends = np.flatnonzero(self.ends_word[ids])
        return ids, np.diff(ends, prepend=-1)

    def learn(self, keys: np.ndarray, words: list[str]) -> None:
        lower = [w.lower() for w in words]
        plain = np.array([_LATIN(w) is not None for w in lower], bool)
        rest = self.tokenizer.encode_batch_fast([words[i] for i in np.flatnonzero(~plain)], add_special_tokens=False)
        rest = [e.ids for e in rest]
        ids, counts = self._plain([lower[i] for i in np.flatnonzero(plain)])
        count = np.empty(len(words), np.int64)
        count[plain], count[~plain] = counts, [len(x) for x in rest]
        first = np.empty(len(words), np.int64)
        first[plain] = np.cumsum(counts) - counts
        first[~plain] = len(ids) + np.cumsum(count[~plain]) - count[~plain]
        first += len(self.ids)
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(rest), np.uint32)])
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.first = np.insert(self.first, place, first)
        self.count = np.insert(self.count, place, count)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and the documents' bounds among them."""
        # A comma or full stop between a letter and a space is always a token
        # of its own, so the word before it needs no second entry.
        folded = data | 32
        letter = (folded >= 97) & (folded <= 122)
        stop = np.zeros(len(data), bool)
        stop[1:] = ((data[1:] == 44) | (data[1:] == 46)) & letter[:-1]
        gap = np.ones(len(data), bool)
        gap[:-1] = (data[1:] == 32) | (data[1:] == 10)
        stop &= gap
        # Special tokens differ from their upper-case spelling, other words don't.
        words = find_words(data, offsets, split=stop, fold_case=b"<|" not in data.tobytes())
        keys, example, word = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.forget()
        place = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inner = place < len(self.keys)
        new[inner] = self.keys[place[inner]] != keys[inner]
        if new.any():
            spans = zip(words.start[example[new]].tolist(), words.end[example[new]].tolist(), strict=True)
            self.learn(keys[new], [data[a:b].tobytes().decode() for a, b in spans])
            place = np.searchsorted(self.keys, keys)
        count = self.count[place][word]
        ends = np.concatenate([[0], np.cumsum(count)])
        picks = np.arange(ends[-1]) + np.repeat(self.first[place][word] - ends[:-1], count)
        return self.ids[picks], ends[words.bounds]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder; it outlives a task, so later tasks know its words."""
    return Encoder(path)


def crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False).tobytes())
