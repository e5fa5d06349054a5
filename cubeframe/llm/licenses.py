"""Find license texts and notices inside documents.

A template is a license notice.  The word shingles of a document are cut into
overlapping windows, twice as long as the templates they are meant to hold and
starting every template length, so each copy lies whole in a window.  Windows
retrieve templates by MinHash bands; exact containment of the template's
shingles in the window then decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeframe.llm.words import Words, byte_blocks, find_words, mix, shingles

#: Usual notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                        "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                        "the License, or (at your option) any later version",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
SHINGLE = 5
#: Bands of one MinHash value each.  A window has less than four times as many
#: shingles as a template it is meant for, so a copy has a similarity of more
#: than a quarter and meets a band with a probability over 1 - (3/4)^32 = 0.9999.
BANDS = 32
_ORDERS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)
_MARKS = np.frombuffer(b".,;:!?\"'()[]", np.uint8)


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words without punctuation marks, so that quoting and line ends don't matter."""
    return find_words(np.where(np.isin(data, _MARKS), np.uint8(32), data), offsets)


def _template(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    words = _words(data, np.array([0, len(data)]))
    if len(words.hash) < SHINGLE:
        raise ValueError(f"a template needs at least {SHINGLE} words: {text!r}")
    return np.unique(shingles(words, SHINGLE)[0])


def _copies(place: np.ndarray, marks: np.ndarray, size: int, least: float) -> list[tuple[int, int]]:
    """First word and number of distinct shingles of every copy of a template.

    ``place`` and ``marks`` are the template's shingles in a text, in order.  A
    copy has at least ``least`` of the template's ``size`` shingles within twice
    as many words.  Two copies never have shingles less than ``SHINGLE`` words
    apart, as none crosses from one to the other.
    """
    copies = []
    first, held, whole = 0, Counter(), False
    for at, mark in enumerate(marks.tolist()):
        apart = at > first and place[at] - place[at - 1] >= SHINGLE
        if whole and apart and (mark in held or place[at] - place[first] >= size):
            copies.append((int(place[first]), len(held)))
            first, held, whole = at, Counter(), False
        held[mark] += 1
        # Before a copy is whole, what lies too far back or comes again later is not part of it.
        while not whole and (place[at] - place[first] >= 2 * size or held[int(marks[first])] > 1 and first < at):
            held[int(marks[first])] -= 1
            held += Counter()
            first += 1
        whole = whole or len(held) >= least * size
    if whole:
        copies.append((int(place[first]), len(held)))
    return copies


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = NOTICES, key: str = "doc_id",
                  text: str = "text", least: float = 0.8) -> DataFrame:
    """``(key, license, first_word, containment)`` for every copy found.

    A copy holds at least ``least`` of the template's distinct five-word
    shingles; case and punctuation don't count.  ``first_word`` is the copy's
    first shared word.  Null, empty and short texts give no rows, repeated rows
    repeat theirs.  The templates travel with the task and are meant to be a
    reviewed list.
    """
    known = {name: _template(t) for name, t in sorted(templates.items())}
    bands = {name: [(own * order).min() for order in _ORDERS] for name, own in known.items()}
    # Templates of similar length share their windows.
    classes: dict[int, list[str]] = {}
    for name, own in known.items():
        classes.setdefault(1 << (len(own) - 1).bit_length(), []).append(name)
    kind = docs.schema[key].dataType.simpleString()

    def windows(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents and shingle spans of windows of ``2 * size`` shingles."""
        number = -(-np.diff(bounds) // size)
        doc = np.repeat(np.arange(len(number)), number)
        first = bounds[:-1][doc] + size * (np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number))
        return doc, first, np.minimum(first + 2 * size, bounds[1:][doc])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_blocks(batch.column(1)):
                hashes, place, bounds = shingles(_words(data, offsets), SHINGLE)
                if not len(hashes):
                    continue
                cut = {size: windows(bounds, size) for size in classes}
                spans = {size: np.stack(w[1:], axis=1).ravel() for size, w in cut.items()}
                met = {name: np.zeros(len(cut[size][0]), bool) for size, names in classes.items() for name in names}
                for band, order in enumerate(_ORDERS):
                    ordered = np.append(hashes * order, np.uint64(0))
                    for size, names in classes.items():
                        least_hash = np.minimum.reduceat(ordered, spans[size])[::2]
                        for name in names:
                            met[name] |= least_hash == bands[name][band]
                hits = []
                for size, names in classes.items():
                    doc, first, last = cut[size]
                    for name in names:
                        own = known[name]
                        seen: dict[int, list[np.ndarray]] = {}
                        for w in np.flatnonzero(met[name]):
                            shared = first[w] + np.flatnonzero(np.isin(hashes[first[w]:last[w]], own))
                            if len(np.unique(hashes[shared])) >= least * len(own):
                                seen.setdefault(int(doc[w]), []).append(shared)
                        # Windows overlap, so a copy is looked for in all of a document's at once.
                        for d, parts in seen.items():
                            at = np.unique(np.concatenate(parts))
                            hits += [(row + d, name, begin, held / len(own)) for begin, held in
                                     _copies(place[at] - place[bounds[d]], hashes[at], len(own), least)]
                if hits:
                    rows, names, begins, parts = zip(*hits, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(names), pa.array(begins, pa.int64()), pa.array(parts)],
                        [key, "license", "first_word", "containment"])

    return (docs.select(F.col(key), F.col(text).cast("string"))
            .mapInArrow(found, f"`{key}` {kind}, license string, first_word long, containment double"))
