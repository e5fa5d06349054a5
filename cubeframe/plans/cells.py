"""Jobs over the raw cube cells: the current fact table and its audits.

Each function takes a Spark session and the folder holding the raw tables
and returns a DataFrame; the writing jobs also leave their tables in the
session's shared job folder.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeframe.operators import audit
from cubeframe.plans.context import CubeTables
from cubeframe.session import shared_folder
from cubeframe.sources.cells import CURRENT_CELLS_CTE, DIMS, current_cells, split_malformed, write_current_table

# The current table's reference SQL sits beside its job in sources/cells.py.
from cubeframe.sources.cells import CURRENT_CELLS_SQL

CELLS_AS_LOADED_SQL = CURRENT_CELLS_SQL.replace(
    "FROM cube_cells", "FROM (SELECT * FROM cube_cells WHERE loaded_at <= TIMESTAMP '2024-07-01 00:00:00') AS cube_cells")


def current_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw cells, quarantine malformed rows and write the current table.

    The result is read back from the written table, partitioned by table_id.
    """
    out_dir = out_dir or shared_folder(spark, "cells", tables_dir)
    return write_current_table(spark, tables_dir, out_dir)


def as_loaded_at(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01T00:00:00Z") -> DataFrame:
    """The fact table as it stood at a load time, to reproduce a past publication.

    Each cell shows its latest version loaded at or before ``as_of``.
    """
    loaded = F.col("loaded_at") <= F.lit(as_of).cast("timestamp")
    well_formed, _ = split_malformed(CubeTables(spark, tables_dir).cells.filter(loaded))
    return current_cells(well_formed)


def revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells loaded more than once with differing values: first and latest."""
    return audit.cell_revisions(CubeTables(spark, tables_dir).cells)


def late(spark: SparkSession, tables_dir: str, days: int = 150) -> DataFrame:
    """Current cells loaded more than ``days`` days after their period ended."""
    return audit.late_cells(CubeTables(spark, tables_dir).current, days)


def stored_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored total cells that do not equal the sum of their parts."""
    return audit.totals_check(CubeTables(spark, tables_dir).current)


def coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cube, observed current cells against the full cross product."""
    t = CubeTables(spark, tables_dir)
    return audit.cell_coverage(t.cells, t.current)


def column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type of each dimension column of each cube."""
    return audit.infer_types(CubeTables(spark, tables_dir).current)


def extracts_union(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-cube extracts holding only the dimensions each cube uses, unioned by name.

    Cubes that use the same dimensions share an extract.  The current cells are
    written once, in one folder for each set of dimensions, and every extract
    reads its own folder only.
    """
    t = CubeTables(spark, tables_dir)
    out_dir = out_dir or shared_folder(spark, "extracts_current", tables_dir)
    used = F.concat_ws("-", *[F.when(F.col(f"uses_{d}"), F.lit(d)) for d in DIMS], F.lit("time"))
    current = current_cells(t.cells, t.profile.select("table_id", used.alias("dims"))).select(
        "table_id", *DIMS, "time", "value", "dims")
    current.write.mode("overwrite").partitionBy("dims").parquet(out_dir)
    written = spark.read.schema(current.schema).parquet(out_dir)
    sets = [dims for n in range(len(DIMS) + 1) for dims in combinations(DIMS, n)]
    return audit.union_extracts(
        [written.filter(F.col("dims") == "-".join([*dims, "time"])).select("table_id", *dims, "time", "value")
         for dims in sets],
        ["table_id", *DIMS, "time", "value"])


def negative_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cube: negative and null measures among current cells."""
    from cubeframe.operators.series import negative_audit

    return negative_audit(CubeTables(spark, tables_dir).current, "table_id")



# Reference SQL (DuckDB dialect) for the jobs above, one statement per job.

CELL_REVISIONS_SQL = """
WITH versions AS (
  SELECT DISTINCT table_id, district, gender, age, origin, time, value, loaded_at, status
  FROM cube_cells),
ends AS (
  SELECT *,
    first_value(value) OVER first_w AS fv, first_value(loaded_at) OVER first_w AS fl,
    first_value(value) OVER last_w AS lv, first_value(loaded_at) OVER last_w AS ll
  FROM versions
  WINDOW first_w AS (PARTITION BY table_id, district, gender, age, origin, time
                     ORDER BY loaded_at ASC, value DESC NULLS LAST
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING),
         last_w AS (PARTITION BY table_id, district, gender, age, origin, time
                    ORDER BY loaded_at DESC, value DESC NULLS LAST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT table_id, district, gender, age, origin, time,
       any_value(fv) AS first_value, any_value(fl) AS first_loaded_at,
       any_value(lv) AS last_value, any_value(ll) AS last_loaded_at,
       count(*) AS versions, any_value(lv) - any_value(fv) AS change
FROM ends
GROUP BY table_id, district, gender, age, origin, time
HAVING count(DISTINCT struct_pack(v := value, l := loaded_at)) >= 2
   AND count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) >= 2
"""

LATE_CELLS_SQL = f"""
WITH {CURRENT_CELLS_CTE.strip()},
ends AS (
  SELECT *, CAST(CAST(CASE
      WHEN regexp_full_match(time, '[0-9]{{4}}')
        THEN make_date(CAST(time AS INTEGER) + 1, 1, 1)
      WHEN regexp_full_match(time, '[0-9]{{4}}Q[1-4]')
        THEN make_date(CAST(left(time, 4) AS INTEGER), 1, 1)
             + INTERVAL (3 * CAST(right(time, 1) AS INTEGER)) MONTH
      WHEN regexp_full_match(time, '[0-9]{{4}}M(0[1-9]|1[0-2])')
        THEN make_date(CAST(left(time, 4) AS INTEGER), CAST(right(time, 2) AS INTEGER), 1)
             + INTERVAL 1 MONTH
    END AS TIMESTAMP) AS TIMESTAMPTZ) AS period_end
  FROM current_cells)
SELECT table_id, district, gender, age, origin, time, period_end, loaded_at,
       CAST(floor((epoch(loaded_at) - epoch(period_end)) / 86400) AS BIGINT) AS lag_days
FROM ends
WHERE period_end IS NOT NULL AND epoch(loaded_at) - epoch(period_end) > 150 * 86400
"""


def _totals_sql(dim: str) -> str:
    others = [d for d in DIMS if d != dim]
    match = " AND ".join(f"p.{d} IS NOT DISTINCT FROM t.{d}" for d in others)
    return f"""
SELECT t.table_id, '{dim}' AS dim, t.district, t.gender, t.age, t.origin, t.time,
       t.value AS total_value, sum(p.value) AS parts_sum, count(p.table_id) AS n_parts,
       count(p.table_id) - count(p.value) AS n_null
FROM current_cells t LEFT JOIN current_cells p
  ON p.table_id = t.table_id AND p.time = t.time AND {match}
     AND p.{dim} IS NOT NULL AND p.{dim} <> 'T'
WHERE t.{dim} = 'T'
GROUP BY t.table_id, t.district, t.gender, t.age, t.origin, t.time, t.value
HAVING t.value IS NULL OR count(p.table_id) - count(p.value) > 0
    OR abs(t.value - coalesce(sum(p.value), 0))
       > 1e-9 * greatest(abs(t.value), abs(coalesce(sum(p.value), 0)))"""


TOTALS_CHECK_SQL = (f"WITH {CURRENT_CELLS_CTE.strip()}\n"
                    + "\nUNION ALL\n".join(_totals_sql(d) for d in ("district", "gender", "origin")))

CELL_COVERAGE_SQL = f"""
WITH {CURRENT_CELLS_CTE.strip()},
counts AS (
  SELECT table_id, count(DISTINCT district) AS nd, count(DISTINCT gender) AS ng,
         count(DISTINCT age) AS na, count(DISTINCT origin) AS no, count(DISTINCT time) AS nt,
         count(*) AS observed, count(*) FILTER (WHERE status = '..') AS suppressed,
         count(*) FILTER (WHERE value IS NULL) AS null_values
  FROM current_cells GROUP BY table_id)
SELECT table_id,
       CAST((nd > 0)::INTEGER + (ng > 0)::INTEGER + (na > 0)::INTEGER + (no > 0)::INTEGER + 1
            AS INTEGER) AS n_dims,
       CAST(greatest(nd, 1) * greatest(ng, 1) * greatest(na, 1) * greatest(no, 1) * nt
            AS BIGINT) AS possible,
       observed, suppressed, null_values,
       observed / (greatest(nd, 1) * greatest(ng, 1) * greatest(na, 1) * greatest(no, 1) * nt)
         AS density
FROM counts
"""

INFER_TYPES_SQL = f"""
WITH {CURRENT_CELLS_CTE.strip()},
stacked AS (
  SELECT table_id, 'district' AS "column", district AS v FROM current_cells UNION ALL
  SELECT table_id, 'gender', gender FROM current_cells UNION ALL
  SELECT table_id, 'age', age FROM current_cells UNION ALL
  SELECT table_id, 'origin', origin FROM current_cells UNION ALL
  SELECT table_id, 'time', time FROM current_cells)
SELECT table_id, "column",
  CASE WHEN coalesce(bool_and(regexp_full_match(v, '-?(0|[1-9][0-9]*)'))
                       FILTER (WHERE v NOT IN ('', 'NA')), true) THEN 'long'
       WHEN coalesce(bool_and(regexp_full_match(v, '-?(0|[1-9][0-9]*)([.][0-9]+)?'))
                       FILTER (WHERE v NOT IN ('', 'NA')), true) THEN 'double'
       ELSE 'string' END AS type,
  count(*) FILTER (WHERE v IS NULL OR v IN ('', 'NA')) AS n_null
FROM stacked
GROUP BY table_id, "column"
HAVING count(v) > 0
"""

UNION_EXTRACTS_SQL = f"""
WITH {CURRENT_CELLS_CTE.strip()}
SELECT table_id, district, gender, age, origin, time, value FROM current_cells
"""

NEGATIVE_AUDIT_SQL = f"""
WITH {CURRENT_CELLS_CTE.strip()}
SELECT table_id, count(*) FILTER (WHERE value < 0) AS n_negative,
       count(*) FILTER (WHERE value IS NULL) AS n_null, min(value) AS min_value,
       count(*) FILTER (WHERE value < 0) > 0 AS has_negative
FROM current_cells GROUP BY table_id
"""
