"""Chart jobs: series of the largest age-by-gender cube and per-cube time series.

The series frame S is the cube using gender and age with the most current
cells, at its greatest period, other dimensions eliminated: ``age`` as a
number, ``gender`` as its English label and ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeframe.functions import formatting as fmt
from cubeframe.operators import series as sr
from cubeframe.operators.cube import eliminate
from cubeframe.operators.labels import label_columns
from cubeframe.operators.rows import number_within
from cubeframe.plans.context import CubeTables
from cubeframe.session import shared_folder
from cubeframe.sources.cells import CURRENT_CELLS_CTE, TABLE_TOTALS_CTE, eliminated_where
from cubeframe.sources.metadata import LATEST_META_CTE


def age_gender_frame(t: CubeTables) -> DataFrame:
    table_id = t.largest_table(("gender", "age"))
    cells = t.cells.filter(F.col("table_id") == table_id)
    latest = cells.agg(F.max("time").alias("time"))
    # A one-row aggregate: the semi-join keeps cells of the greatest period.
    at_latest = cells.join(F.broadcast(latest), "time", "left_semi")
    long = eliminate(at_latest, t.profile, keep=["gender", "age"])
    labelled = label_columns(long, t.members, ["gender"], "en")
    return labelled.select(F.col("age").try_cast("long").alias("age"), "gender", "value")


def split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series per gender of value by age, with point positions."""
    s = age_gender_frame(CubeTables(spark, tables_dir))
    return sr.series_split(s, "age", "value", "gender")


def sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pyramid sides when ``Men`` is given as the left group."""
    s = age_gender_frame(CubeTables(spark, tables_dir))
    return sr.pyramid_sides(s, "gender", ["Men"])


def mirrored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Men mirrored to the left of Women; totals drop out."""
    s = age_gender_frame(CubeTables(spark, tables_dir))
    left, right = sr.choose_sides(sr.group_values(s, "gender"), ["Men"])
    return sr.pyramid_mirror(s, "gender", left, right).select(
        "age", "gender", "side", "side_order", "y", "magnitude")


def stacked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal stack bounds by age, series in label order."""
    s = age_gender_frame(CubeTables(spark, tables_dir))
    return sr.stack_normal(s, "age", "gender").select("age", "gender", "value", "lower", "upper")


def shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent stack shares by age."""
    s = age_gender_frame(CubeTables(spark, tables_dir))
    return sr.stack_percent(s, "age").select("age", "gender", "value", "share")


def highlighted(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows of the Women series highlighted; unmatched highlight values written out."""
    s = age_gender_frame(CubeTables(spark, tables_dir))
    marked, unmatched = sr.flag_highlight(s, ["Women", "Children"], "gender")
    unmatched.write.mode("overwrite").parquet(out_dir or shared_folder(spark, "highlight_unmatched", tables_dir))
    return marked.select("age", "gender", "value", "highlighted")


def time_series(t: CubeTables) -> DataFrame:
    return eliminate(t.cells, t.profile, keep=[])


def axis_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart type of each cube's time axis."""
    return sr.profile_axis(time_series(CubeTables(spark, tables_dir)), "table_id", "time")


def last_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line charts of every cube: the last point labelled."""
    e = sr.last_points(time_series(CubeTables(spark, tables_dir)), "table_id", "time", "line")
    label = F.when(F.col("show_label"), fmt.format_fixed(F.col("value"), 0, ".", ","))
    return e.select("table_id", "time", "value", "show_label", label.alias("label"))


def pyramid(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole pyramid job: check signs, choose sides, mirror, label and write.

    Men go left and the only female label among the rest right; totals drop
    out.  Negative values are reported before mirroring, since a mirrored
    negative would cross the axis.
    """
    t = CubeTables(spark, tables_dir)
    s = age_gender_frame(t)
    out_dir = out_dir or shared_folder(spark, "pyramid", tables_dir)
    sr.negative_audit(s.withColumn("_all", F.lit("all")), "_all").write.mode("overwrite").parquet(
        f"{out_dir}/sign_check")
    left, right = sr.choose_sides(sr.group_values(s, "gender"), ["Men"])
    mirrored_s = sr.pyramid_mirror(s, "gender", left, right)
    pointed = number_within(mirrored_s, ["side"], ["age"], name="point")
    out = pointed.select("age", "side", "gender", "y", "magnitude",
                         fmt.format_fixed(F.col("magnitude"), 0, ".", ",").alias("label"), "point")
    out.write.mode("overwrite").parquet(f"{out_dir}/series")
    return spark.read.parquet(f"{out_dir}/series")


# Reference SQL (DuckDB dialect) for the jobs above, one statement per job.

_SERIES = f"""WITH {CURRENT_CELLS_CTE.strip()},{TABLE_TOTALS_CTE},{LATEST_META_CTE},
pick AS (
  SELECT table_id FROM current_cells GROUP BY table_id
  HAVING bool_or(gender IS NOT NULL) AND bool_or(age IS NOT NULL)
  ORDER BY count(*) DESC, table_id LIMIT 1),
latest AS (SELECT max(time) AS time FROM current_cells WHERE table_id = (SELECT table_id FROM pick)),
codes AS (
  SELECT age, gender, sum(value) AS value
  FROM current_cells JOIN table_totals USING (table_id)
  WHERE table_id = (SELECT table_id FROM pick) AND time = (SELECT time FROM latest)
    AND {eliminated_where('gender', 'age')}
  GROUP BY age, gender),
s AS (
  SELECT TRY_CAST(c.age AS BIGINT) AS age, coalesce(l.label, c.gender) AS gender, c.value
  FROM codes c LEFT JOIN meta_labels l ON l.table_id = (SELECT table_id FROM pick)
       AND l.lang = 'en' AND l.dim = 'gender' AND l.code = c.gender)"""

_SERIES_E = f"""WITH {CURRENT_CELLS_CTE.strip()},{TABLE_TOTALS_CTE},
e AS (
  SELECT table_id, time, sum(value) AS value
  FROM current_cells JOIN table_totals USING (table_id)
  WHERE {eliminated_where()}
  GROUP BY table_id, time)"""

_FEMALE = "('K', 'Kvinder', 'Kvinde', 'Women', 'Woman', 'Female', 'F', 'Arnat', 'Arnaq')"

SERIES_SPLIT_SQL = f"""{_SERIES}
SELECT gender AS series, age AS x, value AS y,
       CAST(row_number() OVER (PARTITION BY gender ORDER BY age ASC NULLS FIRST) AS INTEGER) AS point,
       CAST(count(*) OVER (PARTITION BY gender) AS INTEGER) AS n_points
FROM s
"""

PROFILE_AXIS_SQL = f"""{_SERIES_E},
axis AS (
  SELECT table_id, bool_and(regexp_full_match(time, '[0-9]{{4}}')) AS numeric,
         count(DISTINCT time) AS n_distinct
  FROM e GROUP BY table_id)
SELECT table_id, CASE WHEN numeric THEN 'long' ELSE 'string' END AS x_type, n_distinct,
       CASE WHEN numeric AND n_distinct > 10 THEN 'line'
            WHEN NOT numeric OR n_distinct <= 12 THEN 'column' ELSE 'scatter' END AS kind
FROM axis
"""

PYRAMID_SIDES_SQL = f"""{_SERIES},
others AS (SELECT DISTINCT gender FROM s WHERE gender IS NOT NULL AND gender <> 'Men')
SELECT 'Men' AS "left",
       CASE WHEN (SELECT count(*) FROM others) = 1 THEN (SELECT min(gender) FROM others)
            WHEN (SELECT count(*) FROM others WHERE gender IN {_FEMALE}) = 1
            THEN (SELECT min(gender) FROM others WHERE gender IN {_FEMALE}) END AS "right"
WHERE EXISTS (SELECT 1 FROM s WHERE gender = 'Men')
"""

PYRAMID_MIRROR_SQL = f"""{_SERIES}
SELECT age, gender, CASE WHEN gender = 'Men' THEN 'left' ELSE 'right' END AS side,
       CASE WHEN gender = 'Men' THEN 1 ELSE 2 END AS side_order,
       CASE WHEN gender = 'Men' THEN -value ELSE value END AS y, abs(value) AS magnitude
FROM s WHERE gender IN ('Men', 'Women')
"""

SERIES_LAST_SQL = f"""{_SERIES_E}
SELECT table_id, time, value, show_label,
       CASE WHEN show_label AND NOT isnan(value)
            THEN translate(format('{{:,.0f}}', round(value, 0)), ',', '.') END AS label
FROM (SELECT *, time = max(time) OVER (PARTITION BY table_id) AS show_label FROM e)
"""

STACK_NORMAL_SQL = f"""{_SERIES}
SELECT age, gender, value, lower, lower + value AS upper
FROM (SELECT *, CASE WHEN value IS NOT NULL THEN coalesce(sum(value) OVER (
        PARTITION BY age, value < 0 ORDER BY gender
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) END AS lower
      FROM s)
"""

STACK_PERCENT_SQL = f"""{_SERIES}
SELECT age, gender, value,
       CASE WHEN value IS NOT NULL THEN 100 * value
            / nullif(sum(abs(value)) OVER (PARTITION BY age, value < 0), 0) END AS share
FROM s
"""

FLAG_HIGHLIGHT_SQL = f"""{_SERIES}
SELECT age, gender, value, coalesce(gender IN ('Women', 'Children'), false) AS highlighted FROM s
"""

PYRAMID_SERIES_SQL = f"""{_SERIES},
sides AS (
  SELECT age, CASE WHEN gender = 'Men' THEN 'left' ELSE 'right' END AS side, gender,
         CASE WHEN gender = 'Men' THEN -value ELSE value END AS y, abs(value) AS magnitude
  FROM s WHERE gender IN ('Men', 'Women'))
SELECT age, side, gender, y, magnitude,
       translate(format('{{:,.0f}}', round(magnitude, 0)), ',', '.') AS label,
       CAST(row_number() OVER (PARTITION BY side ORDER BY age ASC NULLS FIRST) AS INTEGER) AS point
FROM sides
"""
