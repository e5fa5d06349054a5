"""Text helpers: ASCII slugs built from built-in string expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Danish letters spelled out before accents are removed.
SPELLED = {"æ": "ae", "ø": "oe", "å": "aa"}


def _accent_table() -> tuple[str, str]:
    """Letters with accents and their base letters: every letter that Unicode
    decomposes to an ASCII letter with marks."""
    src, dst = [], []
    for cp in range(0x00C0, 0x10000):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, BASE = _accent_table()


def slug(name: Column, empty: str = "doc") -> Column:
    """Lower-case ASCII snake-case slug of a name; ``empty`` when nothing is left."""
    s = F.lower(name)
    for letter, spelled in SPELLED.items():
        s = F.replace(s, F.lit(letter), F.lit(spelled))
    s = F.regexp_replace(F.translate(s, ACCENTED, BASE), r"\p{M}+", "")
    s = F.regexp_replace(s, "[^a-z0-9]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return F.when(F.coalesce(F.length(s), F.lit(0)) == 0, F.lit(empty)).otherwise(s)
