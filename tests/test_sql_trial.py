"""Tests for trial runs of SQL transforms."""

import pytest

from hourlake.operators.hours import HourRange
from hourlake.plans.sql_trial import (
    compare_fields,
    run_sql_trial,
    trial_sql_comparison_query,
)
from hourlake.plans.trial import TrialError
from tests.compare import assert_same_rows, run_duckdb_query
from tests.rows import AD_STAGE_SCHEMA, ONE, TWO, add_parquet_file, staged


def test_values_are_compared_as_multisets(spark):
    current_sql = """VALUES (1, 'a', 0D, map('a', 1, 'b', 2), array('a, b'), 1),
        (1, 'b', double('nan'), NULL, array(), NULL) AS t(N, swapped, d, m, l, dropped)"""
    trial_sql = """VALUES (NULL, 'b', -0D, map('b', 2, 'a', 1), array('a', 'b')),
        (2, 'a', double('nan'), NULL, array()) AS t(n, swapped, d, m, l)"""
    expected = [
        ("n", "int", "int", 2, 1, 2),
        ("swapped", "string", "string", 2, 2, 0),
        ("d", "double", "double", 2, 2, 0),
        ("m", "map<string,int>", "map<string,int>", 1, 1, 0),
        ("l", "array<string>", "array<string>", 2, 2, 1),
        ("dropped", "int", None, 1, None, None),
    ]
    assert_same_rows(
        compare_fields(spark.sql(current_sql), spark.sql(trial_sql)).collect(), expected
    )


def test_trial_filters_by_hour_range_and_invalid_sql_preserves_output(spark, tmp_path):
    source = add_parquet_file(
        tmp_path / "staged", [staged(ONE, os="a"), staged(TWO, os="b")], AD_STAGE_SCHEMA
    )
    target = str(tmp_path / "trial")
    run_sql_trial(
        spark, source, target, "SELECT os FROM trial_input -- all;", HourRange(TWO)
    )
    for invalid_sql in (
        "SELEC 1",
        "SELECT absent",
        "DROP VIEW trial_input",
        "SELECT 1 a, 2 A",
    ):
        with pytest.raises(TrialError):
            run_sql_trial(spark, source, target, invalid_sql)
    assert spark.read.parquet(f"{target}/candidate").collect() == [("b",)]


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_proposed_transform_makes_only_expected_changes(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    field_stats = {
        row.field: row for row in trial_sql_comparison_query(spark, data_dir).collect()
    }
    retyped_fields = {
        "ctmap",
        "gfpcontentid",
        "adxaccountid",
        "sellerreserveprice",
        "hb_crid",
        "topic",
    }
    assert {
        name for name, row in field_stats.items() if row.changed_values is None
    } == retyped_fields
    counts_sql = (
        "SELECT count(*) FILTER (userid = ''), count(ctmap['topic']) FROM typed_stage"
    )
    [(empty_id_count, topic_count)] = run_duckdb_query(data_dir, counts_sql)
    assert (len(field_stats), field_stats["topic"].trial_values) == (102, topic_count)
    assert (
        sum(row.changed_values or 0 for row in field_stats.values()) == empty_id_count
    )
