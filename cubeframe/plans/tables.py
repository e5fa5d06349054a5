"""Publication tables over the largest district-by-gender cube.

The long frame of these jobs is one cube (the one using district and gender
with the most current cells) with age and origin eliminated, giving
``district, gender, time, value`` as codes.  Picking the cube collects one
table ID; afterwards the ID filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeframe.functions import formatting as fmt
from cubeframe.operators import crosstab as xt
from cubeframe.operators import rows
from cubeframe.operators.labels import label_columns
from cubeframe.plans.context import CubeTables
from cubeframe.session import saved, shared_folder
from cubeframe.sources.cells import CURRENT_CELLS_CTE, TABLE_TOTALS_CTE, eliminated_where
from cubeframe.sources.metadata import LATEST_META_CTE

GENDER_COLUMNS = ["K", "M", "T"]


def district_gender_frame(t: CubeTables) -> DataFrame:
    table_id = t.largest_table(("district", "gender"))
    return t.long_frame(table_id, ("district", "gender")).select("district", "gender", "time", "value")


def _regions(t: CubeTables, grouping: str = "region.agg") -> DataFrame:
    return (t.table("member_groupings")
            .filter((F.col("grouping") == grouping) & (F.col("dim") == "district"))
            .select(F.col("code").alias("district"), F.col("group_code").alias("region"))
            .dropDuplicates(["district"]))


def wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District and period by gender, one value column per observed gender code."""
    long = district_gender_frame(CubeTables(spark, tables_dir))
    return xt.crosstab(long, ["gender"], stubs=["district", "time"], order="sorted")


def counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per district and gender, absent combinations null."""
    cells = CubeTables(spark, tables_dir).cells.filter(
        F.col("district").isNotNull() & F.col("gender").isNotNull()).select("district", "gender")
    return xt.crosstab(cells, ["gender"], stubs=["district"], value=None, order="sorted")


def columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column index of a period-by-gender crosstab with district stubs."""
    long = district_gender_frame(CubeTables(spark, tables_dir))
    return xt.column_index(long, ["district"], ["time", "gender"], order="first_seen")


def without_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gender crosstab with the total column dropped and every row kept."""
    long = district_gender_frame(CubeTables(spark, tables_dir))
    return xt.crosstab(long, ["gender"], stubs=["district", "time"], drop={"gender": ["T"]})


def secondary_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of the gender columns, the total flagged as secondary."""
    long = district_gender_frame(CubeTables(spark, tables_dir))
    index = xt.column_index(long, ["district", "time"], ["gender"], order="sorted")
    return xt.flag_columns(index, {"gender": ["T"]}, n_stubs=2)


def unknown_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested drop or flag values that the long frame does not have."""
    long = district_gender_frame(CubeTables(spark, tables_dir))
    return xt.unmatched_values(long, {"gender": ["T", "Totaal"], "genders": ["M"],
                                      "district": ["A01", "a01"]})


def spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header spans of the period-by-gender column index."""
    long = district_gender_frame(CubeTables(spark, tables_dir))
    index = xt.column_index(long, ["district"], ["time", "gender"], order="first_seen")
    return xt.header_spans(index, ["time", "gender"])


def _totals_with_region(t: CubeTables) -> DataFrame:
    long = district_gender_frame(t).filter(F.col("gender") == "T")
    return long.join(_regions(t), "district", "left")


def region_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive rows of one region, rows ordered by district and period."""
    t = CubeTables(spark, tables_dir)
    numbered = rows.number_rows(_totals_with_region(t), ["district", "time"])
    return rows.runs(numbered.withColumnRenamed("region", "group"), "group")


def ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals sorted by region (nulls last), district and period, numbered."""
    t = CubeTables(spark, tables_dir)
    order = [F.col("region").asc_nulls_last(), F.col("district").asc_nulls_first(),
             F.col("time").asc_nulls_first()]
    numbered = rows.number_rows(_totals_with_region(t), order)
    return rows.mark_last(numbered).select("region", "district", "time", "value", "row_no", "is_last")


def flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals numbered by district and period, flagged by position, value and predicate."""
    t = CubeTables(spark, tables_dir)
    long = district_gender_frame(t).filter(F.col("gender") == "T")
    numbered = rows.number_rows(long, ["district", "time"])
    out = rows.flag_rows(numbered, "district", positions=[1, 2], values=["A01"],
                         predicate=F.col("value") > 1000)
    return out.select("row_no", "district", "time", "by_position", "by_value", "by_predicate")


def column_decimals(df: DataFrame, column: str, digits: int) -> int:
    """The decimal count of a whole column (a one-row aggregate)."""
    row = df.agg(F.max(fmt.significant_decimals(F.col(column), digits))).first()
    return int(row[0] or 0)


def formatted(spark: SparkSession, tables_dir: str, digits: int = 3) -> DataFrame:
    """The long frame with values at 3 significant digits, Danish marks."""
    long = district_gender_frame(CubeTables(spark, tables_dir))
    d = column_decimals(long, "value", digits)
    return long.select("district", "gender", "time",
                       fmt.format_fixed(F.col("value"), d).alias("value"))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart labels of the long frame: one decimal, Danish marks, a suffix."""
    long = district_gender_frame(CubeTables(spark, tables_dir))
    return long.withColumn("label", fmt.chart_label(F.col("value"), 1, " pers.", "da"))


def _at_column_decimals(long: DataFrame, col_dims: list[str], digits: int) -> DataFrame:
    """``long`` with ``shown``, its values printed with the decimals that their
    crosstab column needs for ``digits`` significant figures.

    The columns must have been counted: one row of each is broadcast.
    """
    named = long.withColumn("column", xt.column_name(col_dims))
    decimals = named.groupBy("column").agg(
        F.coalesce(F.max(fmt.significant_decimals(F.col("value"), digits)), F.lit(0)).alias("decimals"))
    return named.join(F.broadcast(decimals), "column").withColumn("shown", fmt.format_fixed(F.col("value"), F.col("decimals")))


def _formatted_genders(spark: SparkSession, tables_dir: str, shown: Column) -> DataFrame:
    """The gender crosstab of ``shown``, an expression over values and their text."""
    long = district_gender_frame(CubeTables(spark, tables_dir))
    columns = xt.collect_columns(xt.column_index(long, ["district", "time"], ["gender"], order="sorted"))
    text = _at_column_decimals(long, ["gender"], digits=3).withColumn("shown", shown)
    return xt.crosstab(text, ["gender"], stubs=["district", "time"], value="shown", columns=columns)


def zeros_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The formatted gender crosstab with zero cells shown as an en dash."""
    return _formatted_genders(spark, tables_dir, fmt.replace_zero(F.col("value"), F.col("shown")))


def missing_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The formatted gender crosstab with missing cells and pivot holes shown as '..'."""
    table = _formatted_genders(spark, tables_dir, fmt.replace_missing(F.col("value"), F.col("shown")))
    return table.fillna(fmt.MISSING, subset=[f"`{c}`" for c in table.columns[2:]])


def plain_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual totals per district as a publication table: formatted, symbols, numbered."""
    long = district_gender_frame(CubeTables(spark, tables_dir))
    annual = long.filter((F.col("gender") == "T") & F.col("time").rlike(r"^[0-9]{4}$"))
    d = column_decimals(annual, "value", 3)
    text = fmt.replace_missing(F.col("value"), fmt.replace_zero(
        F.col("value"), fmt.format_fixed(F.col("value"), d)))
    out = annual.select(F.col("district").alias("District"), F.col("time").cast("string"),
                        text.alias("value"))
    return rows.number_rows(out, ["District", "time"]).select("District", "time", "value", "row_no")


def publication_crosstab(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         digits: int = 7, drop: dict | None = None) -> DataFrame:
    """Whole crosstab job: label, pivot, format, replace symbols, spans, write.

    Writes the formatted wide table, the column index, the header spans and a report of
    unmatched drop values under ``out_dir``; returns the table in long form:
    ``district, col_name, ordinal, cell``, one row per district and column.
    """
    t = CubeTables(spark, tables_dir)
    out_dir = out_dir or shared_folder(spark, "crosstab_publication", tables_dir)
    table_id = t.largest_table(("district", "gender"))
    long = t.long_frame(table_id, ("district", "gender")).withColumn("table_id", F.lit(table_id))
    labelled = saved(label_columns(long, t.members, ["district", "gender", "time"], "en").select(
        "district", "gender", "time", "value"), "labelled")
    drop = drop or {}
    xt.unmatched_values(labelled, drop).write.mode("overwrite").parquet(f"{out_dir}/unmatched")
    index = xt.column_index(labelled, ["district"], ["time", "gender"], order="first_seen")
    if drop:
        index = index.filter(~xt.drop_predicate(drop))
    index.write.mode("overwrite").parquet(f"{out_dir}/columns")
    index = spark.read.parquet(f"{out_dir}/columns")
    xt.header_spans(index, ["time", "gender"]).write.mode("overwrite").parquet(f"{out_dir}/spans")
    names = xt.collect_columns(index)
    text = _at_column_decimals(labelled, ["time", "gender"], digits).withColumn(
        "shown", fmt.replace_missing(F.col("value"), fmt.replace_zero(F.col("value"), F.col("shown"))))
    shown = xt.crosstab(text, ["time", "gender"], stubs=["district"], value="shown", columns=names)
    shown = shown.fillna(fmt.MISSING, subset=[f"`{n}`" for n in names])
    shown.write.mode("overwrite").parquet(f"{out_dir}/wide")
    # Long form: every district against every column, holes included.
    cells = spark.read.schema(shown.schema).parquet(f"{out_dir}/wide").select("district", F.explode(F.array(*[
        F.struct(F.lit(n).alias("col_name"), F.col(f"`{n}`").alias("cell")) for n in names])).alias("_c"))
    return (cells.select("district", "_c.*").join(index.select(F.col("name").alias("col_name"), "ordinal"), "col_name")
            .select("district", "col_name", "ordinal", "cell"))


# Reference SQL (DuckDB dialect) for the jobs above, one statement per job.

_LONG = f"""WITH {CURRENT_CELLS_CTE.strip()},{TABLE_TOTALS_CTE},
pick AS (
  SELECT table_id FROM current_cells GROUP BY table_id
  HAVING bool_or(district IS NOT NULL) AND bool_or(gender IS NOT NULL)
  ORDER BY count(*) DESC, table_id LIMIT 1),
long AS (
  SELECT district, gender, time, sum(value) AS value
  FROM current_cells JOIN table_totals USING (table_id)
  WHERE table_id = (SELECT table_id FROM pick) AND {eliminated_where('district', 'gender')}
  GROUP BY district, gender, time)"""

_REGIONS = """
regions AS (
  SELECT DISTINCT code AS district, group_code AS region FROM member_groupings
  WHERE grouping = 'region.agg' AND dim = 'district')"""


def _decimals_sql(x: str, digits: int) -> str:
    """Decimals that ``digits`` significant figures of ``x`` need (reference SQL)."""
    sci = f"format('{{:.{digits - 1}e}}', abs({x}))"
    return (f"CASE WHEN isfinite({x}) THEN greatest(0, length(rtrim(regexp_extract({sci}, "
            f"'[.]([0-9]*)e', 1), '0')) - CAST(regexp_extract({sci}, 'e([+-][0-9]+)', 1) "
            f"AS INTEGER)) END")


def _fixed_sql(x: str, d: str, big: str = ".", dec: str = ",") -> str:
    """``x`` rounded half away from zero to ``d`` decimals, grouped, with marks."""
    cases = " ".join(f"WHEN {k} THEN format('{{:,.{k}f}}', round({x}, {k}))" for k in range(16))
    return f"translate(CASE {d} {cases} END, ',.', '{big}{dec}')"


def _symbols_sql(x: str, d: str) -> str:
    return (f"CASE WHEN {x} IS NULL OR isnan({x}) THEN '..' WHEN {x} = 0 THEN '–' "
            f"ELSE {_fixed_sql(x, d)} END")


_WIDE = f"""{_LONG},
wide AS (
  SELECT district, time,
         max(value) FILTER (WHERE gender = 'K') AS K,
         max(value) FILTER (WHERE gender = 'M') AS M,
         max(value) FILTER (WHERE gender = 'T') AS T
  FROM long GROUP BY district, time)"""

CROSSTAB_SQL = f"""{_WIDE}
SELECT district, time, K, M, T FROM wide
"""

CROSSTAB_COUNT_SQL = """
SELECT district,
       CAST(nullif(count(*) FILTER (WHERE gender = 'K'), 0) AS BIGINT) AS K,
       CAST(nullif(count(*) FILTER (WHERE gender = 'M'), 0) AS BIGINT) AS M,
       CAST(nullif(count(*) FILTER (WHERE gender = 'T'), 0) AS BIGINT) AS T
FROM cube_cells WHERE district IS NOT NULL AND gender IS NOT NULL
GROUP BY district
"""

_INDEX = f"""{_LONG},
column_index AS (
  SELECT CAST(row_number() OVER (ORDER BY first_row) AS INTEGER) AS ordinal, time, gender
  FROM (SELECT time, gender, min(struct_pack(d := district, t := time, g := gender)) AS first_row
        FROM long GROUP BY time, gender))"""

COLUMN_INDEX_SQL = f"""{_INDEX}
SELECT ordinal, time, gender, [time, gender] AS keys, gender AS leaf,
       time || ' – ' || gender AS name
FROM column_index
"""

HEADER_SPANS_SQL = f"""{_INDEX}
SELECT 1 AS level, time AS label, CAST(min(ordinal) AS INTEGER) AS start,
       CAST(count(*) AS INTEGER) AS span
FROM (SELECT *, ordinal - row_number() OVER (PARTITION BY time ORDER BY ordinal) AS run
      FROM column_index)
GROUP BY time, run
"""

CROSSTAB_DROP_SQL = f"""{_WIDE}
SELECT district, time, K, M FROM wide
"""

FLAG_COLUMNS_SQL = f"""{_LONG}
SELECT gender AS "column", CAST(2 + row_number() OVER (ORDER BY gender) AS INTEGER) AS position,
       gender IN ('T') AS secondary
FROM (SELECT DISTINCT gender FROM long)
"""

UNMATCHED_VALUES_SQL = f"""{_LONG},
requested(dim, value) AS (
  VALUES ('gender', 'T'), ('gender', 'Totaal'), ('genders', 'M'), ('district', 'A01'),
         ('district', 'a01')),
present AS (
  SELECT 'district' AS dim, district AS value FROM long UNION
  SELECT 'gender', gender FROM long UNION
  SELECT 'time', time FROM long),
available AS (
  SELECT dim, list_sort(list(DISTINCT value)) AS available FROM present GROUP BY dim)
SELECT r.dim, r.value,
       CASE WHEN r.dim IN ('district', 'gender', 'time', 'value') THEN 'unknown_value'
            ELSE 'unknown_dimension' END AS problem,
       a.available
FROM requested r LEFT JOIN available a USING (dim)
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.dim = r.dim AND p.value = r.value)
"""

_TOTAL_ROWS = f"""{_LONG},{_REGIONS},
total_rows AS (
  SELECT l.district, l.time, l.value, r.region,
         row_number() OVER (ORDER BY l.district, l.time) AS row_no
  FROM long l LEFT JOIN regions r USING (district)
  WHERE l.gender = 'T')"""

ROW_GROUP_RUNS_SQL = f"""{_TOTAL_ROWS}
SELECT region AS "group", min(row_no) AS start, max(row_no) AS "end"
FROM (SELECT *, row_no - row_number() OVER (PARTITION BY region ORDER BY row_no) AS run
      FROM total_rows)
WHERE region IS NOT NULL AND trim(region) <> ''
GROUP BY region, run
"""

ORDER_ROWS_SQL = f"""{_TOTAL_ROWS}
SELECT region, district, time, value,
       row_number() OVER (ORDER BY region ASC NULLS LAST, district, time) AS row_no,
       row_number() OVER (ORDER BY region ASC NULLS LAST, district, time)
         = count(*) OVER () AS is_last
FROM total_rows
"""

FLAG_ROWS_SQL = f"""{_TOTAL_ROWS}
SELECT row_no, district, time, row_no IN (1, 2) AS by_position,
       coalesce(district = 'A01', false) AS by_value, coalesce(value > 1000, false) AS by_predicate
FROM total_rows
"""

FORMAT_COLUMNS_SQL = f"""{_LONG},
decimals AS (SELECT coalesce(max({_decimals_sql('value', 3)}), 0) AS d FROM long)
SELECT district, gender, time,
       CASE WHEN NOT isnan(value) THEN {_fixed_sql('value', 'd')} END AS value
FROM long, decimals
"""

FORMAT_LABELS_SQL = f"""{_LONG}
SELECT district, gender, time, value,
       CASE WHEN NOT isnan(value) THEN {_fixed_sql('value', '1')} || ' pers.' END AS label
FROM long
"""


def _formatted_wide_sql(replace_zero: bool, replace_missing: bool) -> str:
    cols = []
    for c in ("K", "M", "T"):
        text = _fixed_sql(c, f"d_{c}")
        if replace_zero:
            text = f"CASE WHEN {c} = 0 THEN '–' ELSE {text} END"
        if replace_missing:
            text = f"CASE WHEN {c} IS NULL OR isnan({c}) THEN '..' ELSE {text} END"
        else:
            text = f"CASE WHEN NOT isnan({c}) THEN {text} END"
        cols.append(f"{text} AS {c}")
    decimals = ", ".join(f"coalesce(max({_decimals_sql(c, 3)}), 0) AS d_{c}" for c in ("K", "M", "T"))
    return f"""{_WIDE},
decimals AS (SELECT {decimals} FROM wide)
SELECT district, time, {', '.join(cols)}
FROM wide, decimals
"""


REPLACE_ZEROS_SQL = _formatted_wide_sql(replace_zero=True, replace_missing=False)
REPLACE_MISSING_SQL = _formatted_wide_sql(replace_zero=False, replace_missing=True)

PUBLICATION_TABLE_SQL = f"""{_LONG},
annual AS (SELECT * FROM long WHERE gender = 'T' AND regexp_full_match(time, '[0-9]{{4}}')),
decimals AS (SELECT coalesce(max({_decimals_sql('value', 3)}), 0) AS d FROM annual)
SELECT district AS District, time, {_symbols_sql('value', 'd')} AS value,
       row_number() OVER (ORDER BY district, time) AS row_no
FROM annual, decimals
"""

CROSSTAB_PUBLICATION_SQL = f"""{_LONG},{LATEST_META_CTE},
labelled AS (
  SELECT coalesce(ld.label, l.district) AS district, coalesce(lt.label, l.time) AS time,
         coalesce(lg.label, l.gender) AS gender, l.value
  FROM long l
  LEFT JOIN meta_labels ld ON ld.table_id = (SELECT table_id FROM pick) AND ld.lang = 'en'
       AND ld.dim = 'district' AND ld.code = l.district
  LEFT JOIN meta_labels lt ON lt.table_id = (SELECT table_id FROM pick) AND lt.lang = 'en'
       AND lt.dim = 'time' AND lt.code = l.time
  LEFT JOIN meta_labels lg ON lg.table_id = (SELECT table_id FROM pick) AND lg.lang = 'en'
       AND lg.dim = 'gender' AND lg.code = l.gender),
columns AS (
  SELECT CAST(row_number() OVER (ORDER BY first_row) AS INTEGER) AS ordinal, time, gender,
         time || ' – ' || gender AS col_name
  FROM (SELECT time, gender, min(struct_pack(d := district, t := time, g := gender)) AS first_row
        FROM labelled GROUP BY time, gender)),
grid AS (
  SELECT d.district, c.col_name, c.ordinal, l.value
  FROM (SELECT DISTINCT district FROM labelled) d CROSS JOIN columns c
  LEFT JOIN labelled l ON l.district = d.district AND l.time = c.time AND l.gender = c.gender),
decimals AS (
  SELECT col_name, coalesce(max({_decimals_sql('value', 7)}), 0) AS d FROM grid GROUP BY col_name)
SELECT district, col_name, ordinal, {_symbols_sql('value', 'd')} AS cell
FROM grid JOIN decimals USING (col_name)
"""
