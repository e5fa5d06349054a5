"""Selections of members, one per dimension of a cube query.

A selection is one of: listed codes (``items``), a wildcard pattern
(``pattern``), every member (``all``), the first n members (the last n on a
time dimension, ``top``) or the groups of a named grouping (``agg``).
Python values convert as a cube query expects: a list is always items, even
when an element contains a wildcard; a lone string with ``*`` or ``?`` is a
pattern, ``"*"`` alone means all, and any other string is one item.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Items:
    codes: tuple[str, ...]
    kind: str = field(default="item", init=False)


@dataclass(frozen=True)
class Pattern:
    pattern: str
    kind: str = field(default="pattern", init=False)


@dataclass(frozen=True)
class All:
    kind: str = field(default="all", init=False)


@dataclass(frozen=True)
class Top:
    n: int = 1
    kind: str = field(default="top", init=False)


@dataclass(frozen=True)
class Agg:
    grouping: str
    values: tuple[str, ...]
    kind: str = field(default="agg", init=False)


Selection = Items | Pattern | All | Top | Agg


def items(*codes) -> Items:
    return Items(tuple(str(c) for c in codes))


def top(n: int = 1) -> Top:
    return Top(int(n))


def everything() -> All:
    return All()


def grouped(grouping: str, *values: str) -> Agg:
    return Agg(grouping, tuple(values))


def as_selection(value) -> Selection:
    """Convert a Python value to a selection (see the module docstring)."""
    if isinstance(value, (Items, Pattern, All, Top, Agg)):
        return value
    if isinstance(value, str):
        if value == "*":
            return All()
        if "*" in value or "?" in value:
            return Pattern(value)
        return Items((value,))
    if isinstance(value, range):
        return Items(tuple(str(v) for v in value))
    if isinstance(value, (list, tuple)):
        return Items(tuple(str(v) for v in value))
    return Items((str(value),))
