"""The cube query with its options, on the smallest tables: names by code,
codes instead of labels, kept dimensions, patterns, groupings and top."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cubeframe.operators import cube as ops
from cubeframe.operators.query import Dimension, query_cube
from cubeframe.operators.selection import grouped, top
from cubeframe.plans.context import CubeTables
from cubeframe.plans.cube import fetch


@pytest.fixture(scope="module")
def cube(spark, small):
    t = CubeTables(spark, small)
    return t, t.largest_table(("gender", "age"))


def _eliminated(t, table_id, keep):
    current, profile = t.table_cells(table_id)
    return ops.eliminate(current, profile, keep=keep)


def test_codes_and_names(cube):
    t, table_id = cube
    out = fetch(t, table_id, {"gender": ["M", "K"], "time": top(2)}, lang="en",
                col_code=True, val_code=True)
    assert out.columns == ["gender", "time", "value"]
    rows = out.collect()
    assert {r.gender for r in rows} <= {"M", "K"} and len({r.time for r in rows}) <= 2
    expected = (_eliminated(t, table_id, ["gender"]).filter(F.col("gender").isin("M", "K"))
                .join(F.broadcast(out.select("time").distinct()), "time").count())
    assert len(rows) == expected


def test_labels_by_default(cube):
    t, table_id = cube
    labels = {r.label for r in t.members.filter(
        (F.col("table_id") == table_id) & (F.col("lang") == "en") & (F.col("dim") == "gender")).collect()}
    out = fetch(t, table_id, {"gender": ["M", "K"]}, lang="en")
    assert {r[0] for r in out.collect()} <= labels


def test_pattern_and_grouping(cube):
    t, table_id = cube
    ages = fetch(t, table_id, {"age": "*0"}, lang="en", val_code=True, col_code=True)
    assert all(r.age.endswith("0") for r in ages.collect())
    grouped_out = fetch(t, table_id, {"age": grouped("5-year.agg", "0-4", "5-9")}, lang="en",
                        col_code=True)
    got = {(r.age, r.time): r.value for r in grouped_out.collect()}
    assert {a for a, _ in got} <= {"0-4", "5-9"}
    parts = (_eliminated(t, table_id, ["age"])
             .filter(F.col("age").isin([str(a) for a in range(5)]))
             .groupBy("time").agg(F.sum("value").alias("v")).collect())
    for r in parts:
        assert got[("0-4", r.time)] == pytest.approx(r.v)


def test_keep_eliminable_dimensions(cube):
    t, table_id = cube
    out = fetch(t, table_id, {"time": top(1)}, lang="en", col_code=True, eliminate="none")
    eliminable = {r.dim for r in t.dimensions.filter(
        (F.col("table_id") == table_id) & (F.col("lang") == "en") & F.col("eliminable")).collect()}
    assert eliminable - {"time"} <= set(out.columns)


def test_unknown_dimension(cube):
    t, table_id = cube
    with pytest.raises(ValueError, match="unknown dimension"):
        fetch(t, table_id, {"colour": ["red"]})


# A made-up cube with a dimension whose name has spaces and a dot.
PLACE = "place of birth (incl. unknown)"
DIMENSIONS = [Dimension("sex", "Sex"), Dimension(PLACE, "Place of birth"), Dimension("unit", "Unit", eliminable=False),
              Dimension("tid", "Year", is_time=True)]


@pytest.fixture(scope="module")
def births(spark):
    rows = [(sex, place, unit, year, float(10 * i + j)) for i, sex in enumerate(["M", "K", "T"]) for place in ["N", "U"]
            for j, unit in enumerate(["persons", "percent"]) for year in ["2020", "2021", "2022"]]
    cells = spark.createDataFrame(rows, f"sex string, `{PLACE}` string, unit string, tid string, value double")
    labels = [("sex", "M", "Men", 1), ("sex", "K", "Women", 2), (PLACE, "N", "Here", 1), (PLACE, "U", "Elsewhere", 2),
              ("tid", "2020", "2020", 1), ("tid", "2021", "2021", 2), ("tid", "2022", "2022", 3)]
    return cells, spark.createDataFrame(labels, "dim string, code string, label string, ordinal long")


def test_any_dimension_is_selected_eliminated_and_labelled(births):
    out = query_cube(*_with_dimensions(births), {PLACE: ["U"], "tid": top(1)}, eliminate="eliminable")
    assert out.columns == ["Place of birth", "Unit", "Year", "value"]
    # Only the stored total of sex counts; the unit cannot be eliminated and comes back in full.
    assert {tuple(r) for r in out.collect()} == {("Elsewhere", "persons", "2022", 20.0), ("Elsewhere", "percent", "2022", 21.0)}
    summed = query_cube(*_with_dimensions(births), {"sex": "M", "unit": "persons"}, val_code=True, col_code=["sex"])
    assert summed.columns == ["sex", "Unit", "Year", "value"]
    assert {tuple(r) for r in summed.collect()} == {("M", "persons", y, 0.0) for y in ("2020", "2021", "2022")}
    full = query_cube(*_with_dimensions(births), {}, eliminate="none")
    assert full.count() == 36 and full.columns[:2] == ["Sex", "Place of birth"]


def _with_dimensions(births):
    cells, members = births
    return cells, DIMENSIONS, members
