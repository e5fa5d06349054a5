"""Cube cells: validation, current versions and the current fact table.

Raw cells arrive in load order with exact repeats and revisions: the same
coordinates loaded again later with a changed value.  The *current* cell of a
coordinate is the row with the latest ``loaded_at``; ties keep the greatest
value, a null value losing to any number.  Coordinates compare nulls as equal,
which is what ``groupBy`` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeframe.functions.codes import is_period
from cubeframe.session import dealt
from cubeframe.sources.tables import read_table

DIMS = ("district", "gender", "age", "origin")
CELL_KEY = ["table_id", *DIMS, "time"]
CELL_COLUMNS = [*CELL_KEY, "value", "status", "loaded_at"]

# Valid member codes of each dimension (regular expressions over the code).
MEMBER_PATTERNS = {
    "district": r"^(A(0[1-9]|1[0-5])|T)\z",
    "gender": r"^[MKT]\z",
    "age": r"^(0|[1-9][0-9]?)\z",
    "origin": r"^[NUT]\z",
}


def current_cells(cells: DataFrame, kinds: DataFrame | None = None) -> DataFrame:
    """One row per coordinate: the latest version of each cell.

    A single aggregate on the full coordinate key.  The winner is the
    greatest ``(loaded_at, value, status)`` struct; struct ordering places
    nulls first, so a null value loses a tie to any number.  Rows are shuffled
    before anything is sorted, over as many tasks as their number asks for, and
    the key is the whole coordinate, so a large cube or district is still
    spread over many tasks.  (Ranking in a window on the same key was measured
    slower.)

    ``kinds`` adds columns to the cells of each ``table_id`` in it, which it
    lists once.  Every task returns its rows sorted by these columns, so a table
    partitioned by them is written without holding all rows for a second sort.
    """
    best = F.max(F.struct("loaded_at", "value", "status")).alias("_best")
    rows, added = dealt(cells, *CELL_KEY), []
    if kinds is not None:
        rows, added = rows.join(kinds, "table_id"), [c for c in kinds.columns if c != "table_id"]
    return rows.groupBy(*added, *CELL_KEY).agg(best).select(
        *CELL_KEY, "_best.value", "_best.status", "_best.loaded_at", *added)


def malformed_reason(cells: DataFrame) -> Column:
    """Why a raw cell is malformed, or null when it is well formed."""
    reason = F.when(~is_period(F.col("time")), F.lit("bad_time"))
    for dim, pattern in MEMBER_PATTERNS.items():
        col = F.col(dim)
        reason = reason.when(col.isNotNull() & ~col.rlike(pattern), F.lit(f"bad_{dim}"))
    value = F.col("value")
    reason = reason.when(F.isnan(value), F.lit("nan_value")).when(value < 0, F.lit("negative_value"))
    return reason


def split_malformed(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw cells into well-formed rows and quarantined rows with a reason."""
    tagged = cells.withColumn("_reason", malformed_reason(cells))
    good = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def read_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cube_cells")


def read_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cells straight from the raw table (no validation)."""
    return current_cells(read_cells(spark, tables_dir))


def validated_current(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current cells over well-formed rows, and the quarantined rows."""
    good, bad = split_malformed(cells)
    return current_cells(good).select(*CELL_COLUMNS), bad


def write_current_table(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Load raw cells into the current fact table and quarantine malformed rows.

    Writes ``<out_dir>/current`` partitioned by ``table_id`` and
    ``<out_dir>/quarantine``; both are overwritten, so a rerun yields the same
    table.  Before the write, rows are range-partitioned on ``table_id`` and
    the period: a cube holding a third of the rows is split over many tasks,
    while small cubes share a task, so each task writes files for only a few
    cubes instead of every task writing one small file per cube.
    """
    current, bad = validated_current(read_cells(spark, tables_dir))
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (current.repartitionByRange(n, "table_id", "time", "district", "gender", "age", "origin")
        .sortWithinPartitions("table_id", "time")
        .write.mode("overwrite").partitionBy("table_id").parquet(f"{out_dir}/current"))
    written = spark.read.schema(current.schema).parquet(f"{out_dir}/current")
    return written.select(*CELL_COLUMNS)


# Reference SQL (DuckDB dialect) for the current cells, used as a common
# table expression by the reference statements of the cube queries.
CURRENT_CELLS_CTE = """
current_cells AS (
  SELECT table_id, district, gender, age, origin, time, value, status, loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY table_id, district, gender, age, origin, time
          ORDER BY loaded_at DESC, value DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM cube_cells)
  WHERE rn = 1)"""

# Per table: whether each dimension stores the total member T.
TABLE_TOTALS_CTE = """
table_totals AS (
  SELECT table_id,
         coalesce(bool_or(district = 'T'), false) AS t_district,
         coalesce(bool_or(gender = 'T'), false) AS t_gender,
         coalesce(bool_or(age = 'T'), false) AS t_age,
         coalesce(bool_or(origin = 'T'), false) AS t_origin
  FROM current_cells GROUP BY table_id)"""


def eliminated_where(*kept: str) -> str:
    """SQL condition keeping, in every dimension not in ``kept``, only stored
    totals when the table has them (reference statements only)."""
    return " AND ".join(f"(NOT t_{d} OR {d} = 'T')" for d in DIMS if d not in kept) or "TRUE"


CURRENT_CELLS_SQL = """
WITH valid AS (
  SELECT * FROM cube_cells
  WHERE regexp_full_match(time, '[0-9]{4}(Q[1-4]|M(0[1-9]|1[0-2]))?')
    AND (district IS NULL OR regexp_full_match(district, 'A(0[1-9]|1[0-5])|T'))
    AND (gender IS NULL OR gender IN ('M', 'K', 'T'))
    AND (age IS NULL OR regexp_full_match(age, '0|[1-9][0-9]?'))
    AND (origin IS NULL OR origin IN ('N', 'U', 'T'))
    AND (value IS NULL OR (NOT isnan(value) AND value >= 0)))
SELECT table_id, district, gender, age, origin, time, value, status, loaded_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY table_id, district, gender, age, origin, time
        ORDER BY loaded_at DESC, value DESC NULLS LAST, status DESC NULLS LAST) AS rn
      FROM valid)
WHERE rn = 1
"""
