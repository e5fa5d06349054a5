"""Cube queries: fetch one cube, or apply one selection to every cube.

``fetch`` is the library's main entry: select members per dimension,
eliminate the rest, show labels and name columns.  The other functions run
one kind of selection over every cube of a folder of raw tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeframe.operators import cube as ops
from cubeframe.operators.labels import choose_language, label_columns
from cubeframe.operators.query import Dimension, query_cube
from cubeframe.operators.selection import Top
from cubeframe.plans.context import CubeTables
from cubeframe.sources import metadata as md
from cubeframe.sources.cells import CURRENT_CELLS_CTE, DIMS, TABLE_TOTALS_CTE, eliminated_where
from cubeframe.sources.metadata import LATEST_META_CTE


def eliminate_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cube collapsed to a time series: ``table_id, time, value``."""
    t = CubeTables(spark, tables_dir)
    return ops.eliminate(t.cells, t.profile, keep=[])


def items_in_every_cube(spark: SparkSession, tables_dir: str, dim: str = "gender",
                        codes: Sequence[str] = ("M", "K")) -> DataFrame:
    """Listed codes of one dimension in every cube that has it, others eliminated."""
    t = CubeTables(spark, tables_dir)
    out = ops.select_cells(t.cells, t.profile, {dim: ops.select_items(dim, codes)})
    return out.select("table_id", dim, "time", "value")


def pattern_in_every_cube(spark: SparkSession, tables_dir: str, dim: str = "age",
                          pattern: str = "*0") -> DataFrame:
    """Codes matching a wildcard pattern in every cube that has the dimension."""
    t = CubeTables(spark, tables_dir)
    out = ops.select_cells(t.cells, t.profile, {dim: ops.select_glob(dim, pattern)})
    return out.select("table_id", dim, "time", "value")


def latest_periods_of_every_cube(spark: SparkSession, tables_dir: str, n: int = 3,
                                 lang: str = "en") -> DataFrame:
    """The last ``n`` periods of each cube's time member list, others eliminated.

    Periods come from the latest valid metadata reply in ``lang``; cubes
    without one are left out.
    """
    t = CubeTables(spark, tables_dir)
    periods = ops.latest_periods(t.time_members(lang), n)
    picked = t.cells.join(periods, ["table_id", "time"], "left_semi")
    return ops.eliminate(picked, t.profile, keep=[])


def rollup_every_cube(spark: SparkSession, tables_dir: str, grouping: str = "5-year.agg",
                      dim: str = "age") -> DataFrame:
    """Members regrouped through a named grouping and summed, per cube."""
    t = CubeTables(spark, tables_dir)
    return ops.rollup_members(t.cells, t.profile, t.table("member_groupings"), grouping, dim)


def labelled_cells(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Every current cell with member labels in ``lang``; codes kept for gender and time."""
    t = CubeTables(spark, tables_dir)
    cells = t.current.select("table_id", *DIMS, "time", "value")
    out = label_columns(cells, t.members, [*DIMS, "time"], lang, keep_codes=["gender", "time"])
    return out.select("table_id", *DIMS, "time", "value", "gender_code", "time_code")


def cells_in_language(spark: SparkSession, tables_dir: str, lang: str | None = "da") -> DataFrame:
    """Current cells labelled in a language chosen by argument, table letter, default."""
    t = CubeTables(spark, tables_dir)
    cells = t.current.select("table_id", *DIMS, "time", "value").withColumn(
        "lang", choose_language(F.col("table_id"), lang))
    out = label_columns(cells, t.members, [*DIMS, "time"], F.col("lang"))
    return out.select("table_id", "lang", *DIMS, "time", "value")


def column_names(spark: SparkSession, tables_dir: str,
                 code_dims: Sequence[str] = ("time",)) -> DataFrame:
    """Result column names per cube, language and dimension."""
    t = CubeTables(spark, tables_dir)
    return md.name_columns(t.dimensions, list(code_dims)).select(
        "table_id", "lang", "dim", "position", "column", "clash")


def metadata_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every saved metadata reply with its validity.

    Invalid replies are written whole (payload and reason) to a quarantine
    table, so they can be fetched again or repaired.
    """
    from cubeframe.session import shared_folder

    meta = CubeTables(spark, tables_dir).table("cube_meta")
    checked = md.checked_replies(meta)
    (checked.filter(~F.col("valid")).select("table_id", "lang", "fetched_at", "payload", "reason")
     .write.mode("overwrite").parquet(out_dir or shared_folder(spark, "metadata_quarantine", tables_dir)))
    return checked.select("table_id", "lang", "fetched_at", "valid", "reason")


def member_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the members of the latest valid metadata reply of each
    cube and language; invalid replies are skipped (``metadata_check`` reports
    them)."""
    from cubeframe.session import shared_folder

    out_dir = out_dir or shared_folder(spark, "members", tables_dir)
    members = CubeTables(spark, tables_dir).members
    members.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(members.schema).parquet(out_dir)


def dimension_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimensions of the latest valid metadata reply of each cube and language."""
    return CubeTables(spark, tables_dir).dimensions.select(
        "table_id", "lang", "title", "dim", "dim_text", "position", "eliminable", "is_time",
        "codes", "labels")


def fetch(tables: CubeTables, table_id: str, selections: Mapping[str, object],
          lang: str | None = None, col_code: bool | Sequence[str] = False,
          val_code: bool | Sequence[str] = False, eliminate: str = "all") -> DataFrame:
    """Query one cube of the fact table; see ``query_cube`` for the options.

    Dimensions and labels come from the cube's latest valid metadata in
    ``lang`` (argument, then the table ID's third letter, then English).  Only
    its few dimension rows reach the driver, because they decide the result's
    columns.
    """
    lang = lang or _language_for(table_id)
    rows = (tables.dimensions.filter((F.col("table_id") == table_id) & (F.col("lang") == lang))
            .select("dim", "dim_text", "position", "eliminable", "is_time").orderBy("position").collect())
    dimensions = [Dimension(r.dim, r.dim_text, r.eliminable, r.is_time or r.dim == "time") for r in rows
                  if r.dim in (*DIMS, "time")] or [Dimension(d, is_time=d == "time") for d in (*DIMS, "time")]
    current, _ = tables.table_cells(table_id)
    unlisted = [d for d in DIMS if d not in {dimension.code for dimension in dimensions}]
    if unlisted:
        # The metadata leaves out dimensions that the facts may still have.
        totals = current.agg(*[F.max(F.col(d) == ops.TOTAL) for d in unlisted]).first()
        for dim, total in zip(unlisted, totals, strict=True):
            current = current.filter(F.col(dim) == ops.TOTAL) if total else current
    members = tables.members.filter((F.col("table_id") == table_id) & (F.col("lang") == lang))
    return query_cube(current, dimensions, members, selections, tables.table("member_groupings"), eliminate, col_code, val_code)


def _language_for(table_id: str) -> str:
    letter = table_id[2:3].upper() if table_id else ""
    return {"N": "kl", "D": "da", "E": "en"}.get(letter, "en")


def fetch_largest_gender_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Men and women in the latest three periods of the largest cube with a gender dimension."""
    t = CubeTables(spark, tables_dir)
    table_id = t.largest_table(("gender",))
    return fetch(t, table_id, {"gender": ["M", "K"], "time": Top(3)}, lang="en")


# Reference SQL (DuckDB dialect) for the jobs above, one statement per job.

_CELLS = f"WITH {CURRENT_CELLS_CTE.strip()},{TABLE_TOTALS_CTE}"
_CELLS_META = f"{_CELLS},{LATEST_META_CTE}"

ELIMINATE_SQL = f"""{_CELLS}
SELECT table_id, time, sum(value) AS value
FROM current_cells JOIN table_totals USING (table_id)
WHERE {eliminated_where()}
GROUP BY table_id, time
"""

SELECT_ITEMS_SQL = f"""{_CELLS}
SELECT table_id, gender, time, sum(value) AS value
FROM current_cells JOIN table_totals USING (table_id)
WHERE gender IN ('M', 'K') AND {eliminated_where('gender')}
GROUP BY table_id, gender, time
"""

SELECT_GLOB_SQL = f"""{_CELLS}
SELECT table_id, age, time, sum(value) AS value
FROM current_cells JOIN table_totals USING (table_id)
WHERE age LIKE '%0' AND {eliminated_where('age')}
GROUP BY table_id, age, time
"""

SELECT_TOP_SQL = f"""{_CELLS_META},
periods AS (
  SELECT table_id, code AS time FROM meta_members WHERE lang = 'en' AND dim = 'time'
  QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY ordinal DESC) <= 3)
SELECT table_id, time, sum(value) AS value
FROM current_cells JOIN table_totals USING (table_id) JOIN periods USING (table_id, time)
WHERE {eliminated_where()}
GROUP BY table_id, time
"""

ROLLUP_MEMBERS_SQL = f"""{_CELLS},
groups AS (
  SELECT DISTINCT code, group_code, group_label, group_ordinal FROM member_groupings
  WHERE grouping = '5-year.agg' AND dim = 'age')
SELECT table_id, group_code, group_label, group_ordinal, time, sum(value) AS value
FROM current_cells JOIN table_totals USING (table_id) JOIN groups ON age = code
WHERE {eliminated_where('age')}
GROUP BY table_id, group_code, group_label, group_ordinal, time
"""


def _labelled(lang_sql: str, dims: tuple[str, ...] = (*DIMS, "time")) -> tuple[str, str]:
    """Select list and joins that show each dimension by its label (reference SQL)."""
    cols = ", ".join(f"coalesce(l_{d}.label, c.{d}) AS {d}" for d in dims)
    joins = "\n".join(
        f"LEFT JOIN meta_labels l_{d} ON l_{d}.table_id = c.table_id AND l_{d}.lang = {lang_sql}"
        f" AND l_{d}.dim = '{d}' AND l_{d}.code = c.{d}" for d in dims)
    return cols, joins


_EN_COLS, _EN_JOINS = _labelled("'en'")
LABEL_VALUES_SQL = f"""{_CELLS_META}
SELECT c.table_id, {_EN_COLS}, c.value, c.gender AS gender_code, c.time AS time_code
FROM current_cells c
{_EN_JOINS}
"""

_DA_COLS, _DA_JOINS = _labelled("'da'")
LABEL_LANGUAGE_SQL = f"""{_CELLS_META}
SELECT c.table_id, 'da' AS lang, {_DA_COLS}, c.value
FROM current_cells c
{_DA_JOINS}
"""

NAME_COLUMNS_SQL = f"""WITH {LATEST_META_CTE.strip()},
named AS (
  SELECT table_id, lang, dim, position,
         CASE WHEN dim IN ('time') THEN dim ELSE dim_text END AS "column"
  FROM meta_dims)
SELECT table_id, lang, dim, position, "column",
       count(*) OVER (PARTITION BY table_id, lang, "column") > 1 AS clash
FROM named
"""

VALIDATE_METADATA_SQL = """
SELECT table_id, lang, fetched_at, reason IS NULL AS valid, reason
FROM (SELECT *, CASE
        WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'unparsable'
        WHEN NOT json_exists(payload, '$.title') THEN 'no_title'
        WHEN coalesce(json_type(payload, '$.variables') <> 'ARRAY', true) THEN 'no_variables'
      END AS reason
      FROM cube_meta)
"""

METADATA_MEMBERS_SQL = f"""WITH {LATEST_META_CTE.strip()}
SELECT table_id, lang, dim, dim_text, position, code, label, ordinal FROM meta_members
"""

DESCRIBE_DIMENSIONS_SQL = f"""WITH {LATEST_META_CTE.strip()}
SELECT table_id, lang, title, dim, dim_text, position, eliminable, is_time, codes, labels
FROM meta_dims
"""

CUBE_FETCH_SQL = f"""{_CELLS_META},
pick AS (
  SELECT table_id FROM current_cells GROUP BY table_id HAVING bool_or(gender IS NOT NULL)
  ORDER BY count(*) DESC, table_id LIMIT 1),
periods AS (
  SELECT code AS time FROM meta_members
  WHERE lang = 'en' AND dim = 'time' AND table_id = (SELECT table_id FROM pick)
  QUALIFY row_number() OVER (ORDER BY ordinal DESC) <= 3),
c AS (
  SELECT table_id, gender, time, sum(value) AS value
  FROM current_cells JOIN table_totals USING (table_id)
  WHERE table_id = (SELECT table_id FROM pick) AND gender IN ('M', 'K')
    AND time IN (SELECT time FROM periods) AND {eliminated_where('gender')}
  GROUP BY table_id, gender, time)
SELECT {_labelled("'en'", ("gender", "time"))[0]}, c.value
FROM c
{_labelled("'en'", ("gender", "time"))[1]}
"""
