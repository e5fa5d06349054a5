"""Every query with a fixed answer against its reference SQL, run by DuckDB
over the same Parquet tables."""

from __future__ import annotations

import pytest

from cubeframe.plans import cells, charts, cube, documents, ingest, tables
from cubeframe.streaming import upsert
from oracle import differences

QUERIES = {
    "cells_current": (cells.current_table, cells.CURRENT_CELLS_SQL),
    "cell_history_at": (cells.as_loaded_at, cells.CELLS_AS_LOADED_SQL),
    "cell_revisions": (cells.revisions, cells.CELL_REVISIONS_SQL),
    "late_cells": (cells.late, cells.LATE_CELLS_SQL),
    "totals_check": (cells.stored_totals, cells.TOTALS_CHECK_SQL),
    "cell_coverage": (cells.coverage, cells.CELL_COVERAGE_SQL),
    "infer_types": (cells.column_types, cells.INFER_TYPES_SQL),
    "union_extracts": (cells.extracts_union, cells.UNION_EXTRACTS_SQL),
    "negative_audit": (cells.negative_measures, cells.NEGATIVE_AUDIT_SQL),
    "eliminate": (cube.eliminate_all, cube.ELIMINATE_SQL),
    "select_items": (cube.items_in_every_cube, cube.SELECT_ITEMS_SQL),
    "select_glob": (cube.pattern_in_every_cube, cube.SELECT_GLOB_SQL),
    "select_top": (cube.latest_periods_of_every_cube, cube.SELECT_TOP_SQL),
    "rollup_members": (cube.rollup_every_cube, cube.ROLLUP_MEMBERS_SQL),
    "label_values": (cube.labelled_cells, cube.LABEL_VALUES_SQL),
    "label_language": (cube.cells_in_language, cube.LABEL_LANGUAGE_SQL),
    "name_columns": (cube.column_names, cube.NAME_COLUMNS_SQL),
    "validate_metadata": (cube.metadata_check, cube.VALIDATE_METADATA_SQL),
    "metadata_members": (cube.member_table, cube.METADATA_MEMBERS_SQL),
    "describe_dimensions": (cube.dimension_table, cube.DESCRIBE_DIMENSIONS_SQL),
    "cube_fetch": (cube.fetch_largest_gender_cube, cube.CUBE_FETCH_SQL),
    "crosstab": (tables.wide, tables.CROSSTAB_SQL),
    "crosstab_count": (tables.counts, tables.CROSSTAB_COUNT_SQL),
    "column_index": (tables.columns, tables.COLUMN_INDEX_SQL),
    "header_spans": (tables.spans, tables.HEADER_SPANS_SQL),
    "crosstab_drop": (tables.without_totals, tables.CROSSTAB_DROP_SQL),
    "flag_columns": (tables.secondary_columns, tables.FLAG_COLUMNS_SQL),
    "unmatched_values": (tables.unknown_requests, tables.UNMATCHED_VALUES_SQL),
    "row_group_runs": (tables.region_runs, tables.ROW_GROUP_RUNS_SQL),
    "order_rows": (tables.ordered, tables.ORDER_ROWS_SQL),
    "flag_rows": (tables.flagged, tables.FLAG_ROWS_SQL),
    "format_columns": (tables.formatted, tables.FORMAT_COLUMNS_SQL),
    "format_labels": (tables.labels, tables.FORMAT_LABELS_SQL),
    "replace_zeros": (tables.zeros_replaced, tables.REPLACE_ZEROS_SQL),
    "replace_missing": (tables.missing_replaced, tables.REPLACE_MISSING_SQL),
    "publication_table": (tables.plain_table, tables.PUBLICATION_TABLE_SQL),
    "crosstab_publication": (tables.publication_crosstab, tables.CROSSTAB_PUBLICATION_SQL),
    "series_split": (charts.split, charts.SERIES_SPLIT_SQL),
    "profile_axis": (charts.axis_kinds, charts.PROFILE_AXIS_SQL),
    "pyramid_sides": (charts.sides, charts.PYRAMID_SIDES_SQL),
    "pyramid_mirror": (charts.mirrored, charts.PYRAMID_MIRROR_SQL),
    "series_last": (charts.last_labels, charts.SERIES_LAST_SQL),
    "stack_normal": (charts.stacked, charts.STACK_NORMAL_SQL),
    "stack_percent": (charts.shares, charts.STACK_PERCENT_SQL),
    "flag_highlight": (charts.highlighted, charts.FLAG_HIGHLIGHT_SQL),
    "pyramid_series": (charts.pyramid, charts.PYRAMID_SERIES_SQL),
    "cells_stream_upsert": (upsert.stream_upsert, upsert.STREAM_UPSERT_SQL),
}

# In the odd tables the largest district-by-gender cube observes only one
# gender, so its crosstab has one value column where the SQL names three; and
# its age-by-gender cube has no "Men" series, which the pyramid jobs reject.
ODD_FIXED_COLUMNS = {"crosstab", "crosstab_drop", "replace_zeros", "replace_missing"}
ODD_NO_PYRAMID = {"pyramid_sides", "pyramid_mirror", "pyramid_series"}

# Made-up data can leave a query with nothing to do; these stay covered at sf0.01.
assert set(QUERIES) >= ODD_FIXED_COLUMNS | ODD_NO_PYRAMID


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_small_tables(spark, small, name):
    query, sql = QUERIES[name]
    assert differences(query(spark, small), small, sql) == []


@pytest.mark.parametrize("name", sorted(set(QUERIES) - ODD_FIXED_COLUMNS - ODD_NO_PYRAMID))
def test_odd_tables(spark, odd, name):
    query, sql = QUERIES[name]
    assert differences(query(spark, odd), odd, sql) == []


@pytest.mark.parametrize("name", sorted(ODD_NO_PYRAMID))
def test_pyramid_needs_its_groups(spark, odd, name):
    with pytest.raises(ValueError, match="pyramid groups not present"):
        QUERIES[name][0](spark, odd).collect()


def test_documents_and_ingest_have_no_sql():
    # Line-oriented jobs are checked against plain-Python decoders instead.
    assert documents.convert and ingest.jsonstat_long
