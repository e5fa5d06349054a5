"""Operators on small rows built here, including odd ones: nulls, repeated
rows, ties, stored totals and codes that look like wildcards."""

from __future__ import annotations

import datetime as dt
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cubeframe.functions import codes, formatting as fmt
from cubeframe.operators import cube, rows, series
from cubeframe.operators.selection import Agg, All, Items, Pattern, Top, as_selection
from cubeframe.sources.cells import CELL_COLUMNS, current_cells, split_malformed

CELLS = ("table_id string, district string, gender string, age string, origin string, "
         "time string, value double, status string, loaded_at timestamp")
T0 = dt.datetime(2026, 1, 1)


def cell(table, district, gender, age, origin, time, value, loaded=T0, status=None):
    return (table, district, gender, age, origin, time, value, status, loaded)


@pytest.fixture(scope="module")
def raw(spark):
    later = T0 + dt.timedelta(days=30)
    rows_ = [
        # Cube A stores gender totals; district is unused.
        cell("A", None, "M", "1", None, "2020", 10.0),
        cell("A", None, "K", "1", None, "2020", 12.0),
        cell("A", None, "T", "1", None, "2020", 22.0),
        cell("A", None, "M", "2", None, "2020", 5.0),
        cell("A", None, "T", "2", None, "2020", 5.0),
        # A revision and an exact repeat.
        cell("A", None, "M", "1", None, "2021", 1.0),
        cell("A", None, "M", "1", None, "2021", 3.0, later),
        cell("A", None, "M", "1", None, "2021", 3.0, later),
        # Tie on loaded_at: the greater value wins, null loses.
        cell("A", None, "K", "1", None, "2021", None, later),
        cell("A", None, "K", "1", None, "2021", 4.0, later),
        # Cube B has no stored totals; its parts are summed.
        cell("B", "A01", None, None, None, "2020Q1", 1.0),
        cell("B", "A02", None, None, None, "2020Q1", None, status=".."),
        cell("B", "A03", None, None, None, "2020Q1", 2.5),
        cell("B", "A01", None, None, None, "2020Q2", None, status=".."),
        # Malformed rows.
        cell("B", "a01", None, None, None, "2020Q1", 1.0),
        cell("B", "A01", None, None, None, "2020Q5", 1.0),
        cell("B", "A01", None, None, None, "2020Q3", -1.0),
    ]
    return spark.createDataFrame(rows_, CELLS)


def _by_key(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_current_cells_pick_latest_then_greatest(raw):
    cur = _by_key(current_cells(raw), "table_id", "gender", "age", "time", "district")
    assert cur[("A", "M", "1", "2021", None)].value == 3.0
    assert cur[("A", "K", "1", "2021", None)].value == 4.0
    assert current_cells(raw).count() == raw.distinct().count() - 2


def test_current_cells_ignore_row_order(raw):
    a = sorted(map(tuple, current_cells(raw).collect()), key=repr)
    b = sorted(map(tuple, current_cells(raw.repartition(5).orderBy(F.rand(7))).collect()), key=repr)
    assert a == b


def test_malformed_rows_are_quarantined(raw):
    good, bad = split_malformed(raw)
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["bad_district", "bad_time", "negative_value"]
    assert good.count() == raw.count() - 3 and good.columns == CELL_COLUMNS


def test_elimination_keeps_totals_or_sums(raw):
    good, _ = split_malformed(raw)
    cur = current_cells(good)
    out = _by_key(cube.eliminate(cur, cube.table_profile(cur)), "table_id", "time")
    assert out[("A", "2020")].value == 27.0  # stored totals: 22 + 5, parts not added again
    assert out[("B", "2020Q1")].value == 3.5  # no totals: nulls skipped
    assert out[("B", "2020Q2")].value is None  # every part null


def test_strict_sums_are_null_with_a_missing_part(raw):
    good, _ = split_malformed(raw)
    cur = current_cells(good)
    out = _by_key(cube.eliminate(cur, cube.table_profile(cur), strict=True), "table_id", "time")
    assert out[("B", "2020Q1")].value is None


def test_unknown_dimension_is_an_error(raw):
    with pytest.raises(ValueError, match="unknown dimension"):
        cube.select_items("colour", ["red"])


def test_glob_keeps_percent_and_underscore_literal(spark):
    df = spark.createDataFrame([("a%b",), ("axb",), ("a_b",), ("ab",), ("a?b",)], "age string")
    got = sorted(r.age for r in df.filter(F.col("age").like(codes.glob_to_like("a%b"))).collect())
    assert got == ["a%b"]
    got = sorted(r.age for r in df.filter(F.col("age").like(codes.glob_to_like("a?b"))).collect())
    assert got == ["a%b", "a?b", "a_b", "axb"]


def test_selection_values_convert_like_a_cube_query():
    assert as_selection(["*0", "1"]) == Items(("*0", "1"))
    assert as_selection("*") == All()
    assert as_selection("2?0") == Pattern("2?0")
    assert as_selection(range(2019, 2021)) == Items(("2019", "2020"))
    assert as_selection(Top(2)) == Top(2) and as_selection(Agg("g", ("a",))).kind == "agg"


def test_period_ends(spark):
    df = spark.createDataFrame([("2019",), ("2019Q4",), ("2019Q1",), ("2019M12",), ("2019M02",),
                                ("2019M13",), ("19",)], "time string")
    got = {r.time: r.end for r in df.select("time", codes.period_end(F.col("time")).alias("end"))
           .collect()}
    assert got["2019"] == got["2019Q4"] == got["2019M12"] == dt.datetime(2020, 1, 1)
    assert got["2019Q1"] == dt.datetime(2019, 4, 1) and got["2019M02"] == dt.datetime(2019, 3, 1)
    assert got["2019M13"] is None and got["19"] is None


def test_significant_digits_one_count_per_column(spark):
    df = spark.createDataFrame([(1.5,), (1234.567,), (None,)], "v double")
    d = df.agg(F.max(fmt.significant_decimals(F.col("v"), 3))).first()[0]
    out = [r.t for r in df.select(fmt.format_fixed(F.col("v"), d).alias("t")).collect()]
    assert out == ["1,5", "1.234,6", None]


def test_chart_labels_follow_the_locale(spark):
    df = spark.createDataFrame([(1234.25,), (-0.04,), (None,)], "v double")
    da = [r.t for r in df.select(fmt.chart_label(F.col("v"), 1, " pers.", "da").alias("t")).collect()]
    en = [r.t for r in df.select(fmt.chart_label(F.col("v"), 1, "", "en").alias("t")).collect()]
    assert da[0] == "1.234,3 pers." and en[0] == "1,234.3" and da[2] is None


@pytest.fixture(scope="module")
def long(spark):
    return spark.createDataFrame([
        ("A01", "2020", "M", 1.0), ("A01", "2020", "K", 2.0), ("A01", "2021", "M", 0.0),
        ("A02", "2021", "K", None), ("A02", "2020", "T", 9.0),
    ], "district string, time string, gender string, value double")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["N", "S", None, " ", "N"]), min_size=1, max_size=30), st.sampled_from([1, 2, 3, 7, 1 << 20]))
def test_runs_match_a_loop(spark, labels, block):
    df = spark.createDataFrame([(i + 1, g) for i, g in enumerate(labels)], "row_no long, grp string")
    with mock.patch.object(rows, "BLOCK", block):
        got = sorted((r.grp, r.start, r.end) for r in rows.runs(df, "grp").collect())
    expected, i = [], 0
    while i < len(labels):
        j = i
        while j + 1 < len(labels) and labels[j + 1] == labels[i]:
            j += 1
        if labels[i] is not None and labels[i].strip():
            expected.append((labels[i], i + 1, j + 1))
        i = j + 1
    assert got == sorted(expected)


def test_row_numbers_are_dense_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    numbered = rows.number_rows(df, ["k"], partitions=7)
    got = [(r.k, r.row_no) for r in numbered.orderBy("row_no").collect()]
    assert got == [(k, k + 1) for k in range(5000)]


def test_pyramid_side_rules():
    assert series.choose_sides(["Men", "Women", "Total"], ["Men"]) == ("Men", "Women")
    assert series.choose_sides(["K", "M"]) == ("M", "K")
    assert series.choose_sides(["x", "Kvinder"]) == ("x", "Kvinder")
    assert series.choose_sides(["b", "a"]) == ("b", "a")
    with pytest.raises(ValueError):
        series.choose_sides(["Men", "Women", "Total"])
    with pytest.raises(ValueError):
        series.choose_sides(["Men", "Total"], ["Men", "Women"])


def test_stacks_keep_signs_apart(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (1, "b", -3.0), (1, "c", 4.0), (1, "d", None)],
                               "age long, gender string, value double")
    out = _by_key(series.stack_normal(df, "age", "gender"), "gender")
    assert (out[("c",)].lower, out[("c",)].upper) == (2.0, 6.0)
    assert (out[("b",)].lower, out[("b",)].upper) == (0.0, -3.0)
    assert out[("d",)].lower is None
    share = _by_key(series.stack_percent(df, "age"), "gender")
    assert share[("a",)].share == pytest.approx(100 * 2 / 6) and share[("b",)].share == 100 * -3 / 3


def test_filters_reach_the_scan(spark, small):
    from cubeframe.plans.context import CubeTables

    t = CubeTables(spark, small)
    current, _ = t.table_cells("BEXST0000")
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(table_id), EqualTo(table_id,BEXST0000)]" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_row_numbers_of_wide_frames_are_dense(spark):
    df = spark.range(300_000).select((F.col("id") * 7919 % 300_007).alias("k"), F.col("id").cast("string").alias("a"), F.lit("x").alias("b"))
    numbered = rows.number_rows(df, ["k"], partitions=7)
    got = numbered.agg(F.count_distinct("row_no"), F.min("row_no"), F.max("row_no")).first()
    assert tuple(got) == (300_000, 1, 300_000)


def test_slugs_spell_every_accented_letter(spark):
    from cubeframe.functions.text import slug

    names = spark.createDataFrame([("Việt ș ǎ été",), ("éa Ærø",)], "n string")
    assert [r[0] for r in names.select(slug(F.col("n"))).collect()] == ["viet_s_a_ete", "ea_aeroe"]


def test_codes_with_a_final_line_break_are_malformed(spark):
    from cubeframe.functions.codes import is_period

    codes = spark.createDataFrame([("2020",), ("2020\n",), ("2020Q1\n",)], "c string")
    assert [r[0] for r in codes.select(is_period(F.col("c"))).collect()] == [True, False, False]


def test_px_records_after_and_inside_the_data_keyword(spark):
    from cubeframe.sources.px import px_headers

    # Made-up file: a note that names the keyword, and a record after the data.
    text = 'TITLE="t";\nNOTE="a;DATA=b";\nDATA=1 ".." 2\n3;\nLAST="x";\n'
    files = spark.createDataFrame([(1, "T", text)], "file_id long, table_id string, payload string")
    assert {r["keyword"]: r["value"] for r in px_headers(files).collect()} == {"TITLE": "t", "NOTE": "a;DATA=b", "LAST": "x"}
