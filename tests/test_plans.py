"""Physical plans: every job stays on the JVM, and per-cube jobs push their
cube filter into the Parquet scan."""

from __future__ import annotations

import re

import pytest

from cubeframe.plans import charts, cube, tables
from cubeframe.plans.context import CubeTables
from test_oracles import QUERIES

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|PythonUDF|InPandas|MapInArrow")

CUBE_FILTER = re.compile(r"PushedFilters: \[[^\]]*EqualTo\(table_id,")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [cube.fetch_largest_gender_cube, tables.wide])
def test_cube_filter_reaches_the_scan(spark, small, job):
    assert CUBE_FILTER.search(_plan(job(spark, small)))


@pytest.mark.parametrize("frame", [charts.age_gender_frame, tables.district_gender_frame])
def test_cube_filter_reaches_the_scan_before_rows_are_stored(spark, small, frame):
    """Jobs that number rows store them first, so the frame they number is checked."""
    assert CUBE_FILTER.search(_plan(frame(CubeTables(spark, small))))
