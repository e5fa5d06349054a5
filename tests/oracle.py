"""Compare a Spark result with a DuckDB statement of the same query.

The DuckDB side sees every Parquet table of a folder as a view under its
table name.  Rows are compared as multisets: floats within a relative
tolerance, timestamps as naive UTC, arrays element by element.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(tables_dir)):
        if name.endswith(".parquet"):
            path = os.path.join(tables_dir, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else
                 (1, f"{v:.6e}") if isinstance(v, float) else (2, repr(v)) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck(tables_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def rows_of_frame(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def differences(df, tables_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences between a Spark result and the SQL; empty when equal."""
    scols, srows = rows_of_frame(df)
    dcols, drows = rows_of_sql(tables_dir, sql)
    problems = []
    if scols != dcols:
        problems.append(f"columns differ: spark {scols} sql {dcols}")
        return problems
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} sql {len(drows)}")
    srows.sort(key=_sort_key)
    drows.sort(key=_sort_key)
    for a, b in zip(srows, drows):
        if not _same(a, b):
            problems.append(f"spark {a}\n   sql {b}")
            if len(problems) >= limit:
                break
    return problems
