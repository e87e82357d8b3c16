"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from hourlake.operators.hours import in_hours
from hourlake.operators.totals import compute_hourly_totals
from hourlake.operators.transform import to_lake_schema
from hourlake.queries import get_all_queries
from hourlake.sources.tables import read_table
from tests.compare import get_physical_plan
from tests.rows import ONE

READ_ONLY_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if query.__module__.split(".")[1] in ("audits", "reports")
}
# These queries need many or all columns, so they are exempt from the column pruning check.
WIDE_QUERIES = {
    "approx_column_profile",
    "field_drift",
    "list_value_counts",
    "repeated_event_audit",
    "stage_source_diff",
    "targeting_column_agreement",
    "typing_loss_audit",
}


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_reports_avoid_python_udfs_use_equi_joins_and_prune_columns(
    spark, awkward_dir, name
):
    plan = get_physical_plan(READ_ONLY_QUERIES[name](spark, awkward_dir))
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan)
    if name not in WIDE_QUERIES:
        assert all(
            read_schema.count(":") <= 10
            for read_schema in re.findall("ReadSchema: (.*)", plan)
        )


def test_casting_one_hour_pushes_down_filters_and_avoids_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        to_lake_schema(read_table(spark, sample_dir, "ad_log").where(in_hours([ONE])))
    )
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan)
    assert (
        "EqualTo(data_date,2024-04-08)" in pushed_filters
        and "EqualTo(data_hour,1)" in pushed_filters
    )
    assert "Exchange" not in plan
    assert plan.count("from_json") == 30


def test_hourly_totals_exclude_array_and_map_columns_from_sorts(spark, sample_dir):
    plan = get_physical_plan(
        compute_hourly_totals(to_lake_schema(read_table(spark, sample_dir, "ad_log")))
    )
    sort_inputs = re.findall(r"\) Sort\nInput \[(\d+)\]: (.*)", plan)
    assert sort_inputs
    assert not any(re.search("ctmap|hb_crid", columns) for _, columns in sort_inputs)
