"""Test that approximate aggregates and samples stay within their stated error bounds."""

import math
import random
from datetime import date

import pytest

from hourlake.audits.values import approx_column_profile_query
from hourlake.fields import FIELD_NAMES, HOUR_KEYS
from hourlake.plans.trial import sample_sessions, trial_session_sample_query
from hourlake.reports.audience import (
    estimate_advertiser_reach,
    approx_advertiser_reach_query,
    store_reach_summaries,
)
from hourlake.reports.slots import approx_cpm_quantiles_query, cpm_quantiles
from tests.compare import run_duckdb_query
from tests.rows import frame, request


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(pairs):
    """Assert the error is within max(5%, 2) for 95% of estimates and max(15%, 3) for all."""
    within_tolerance = [
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 3) for estimate, exact in pairs
    )


def assert_close_quantiles(row, prices):
    """Assert each quantile's rank error is within 0.5%. ``prices`` must be sorted ascending."""
    n = len(prices)
    assert row.priced_rows == n and row.p10 <= row.p50 <= row.p90 <= row.p99
    for q, estimate in [
        (0.1, row.p10),
        (0.5, row.p50),
        (0.9, row.p90),
        (0.99, row.p99),
    ]:
        low = prices[max(math.floor((q - 0.005) * n), 1) - 1]
        high = prices[min(math.ceil((q + 0.005) * n) + 1, n) - 1]
        assert low * (1 - 1e-12) <= estimate <= high * (1 + 1e-12)


def test_column_profile(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{name}', count(*) - count("{name}"), count(*) FILTER ("{name}" = ''),
                   max(length("{name}")), count(DISTINCT "{name}") FROM ad_log"""
        for name in FIELD_NAMES[1:]
    )
    exact_rows = sorted(run_duckdb_query(data_dir, exact_sql))
    profile = sorted(approx_column_profile_query(spark, data_dir).collect())
    assert [row[:4] for row in profile] == [row[:4] for row in exact_rows]
    assert_close_counts(
        [(row[4], exact_row[4]) for row, exact_row in zip(profile, exact_rows)]
    )
    assert all(row.distinct_values == 0 for row in profile if row.max_chars is None)


def test_advertiser_reach(spark, data_dir):
    exact_sql = """
        SELECT advertiserid, coalesce(data_date::VARCHAR, 'all'), sum(impressions),
               count(DISTINCT userid)
        FROM typed_log WHERE impressions > 0 AND advertiserid IS NOT NULL AND userid <> ''
        GROUP BY advertiserid, ROLLUP (data_date)"""
    exact_rows = sorted(run_duckdb_query(data_dir, exact_sql))
    reach = sorted(approx_advertiser_reach_query(spark, data_dir).collect())
    assert [row[:3] for row in reach] == [row[:3] for row in exact_rows]
    assert_close_counts(
        [(row[3], exact_row[3]) for row, exact_row in zip(reach, exact_rows)]
    )


def test_date_range_reach_merges_compact_daily_sketches(spark, tmp_path):
    path = str(tmp_path / "reach")
    for day in (1, 2, 3, 2):
        users_df = spark.range(day * 100_000, day * 100_000 + 200_000).selectExpr(
            f"DATE'2024-04-0{day}' data_date",
            *("string(id) userid", "'7' advertiserid", "1 impressions"),
        )
        store_reach_summaries(users_df, path)
    overall = (
        estimate_advertiser_reach(spark, path, first=date(2024, 4, 2))
        .filter("period = 'all'")
        .first()
    )
    assert (overall.impressions, overall.reach) == (
        400_000,
        pytest.approx(300_000, rel=0.05),
    )
    assert max(len(row.users) for row in spark.read.parquet(path).collect()) < 9_000


def test_cpm_quantiles(spark, data_dir):
    exact_sql = """
        SELECT siteid, adunitname, list_sort(list(1000 * money / impressions))
        FROM typed_log WHERE impressions > 0 AND money > 0 GROUP BY ALL"""
    prices = {
        (site, slot): cpms for site, slot, cpms in run_duckdb_query(data_dir, exact_sql)
    }
    for row in approx_cpm_quantiles_query(spark, data_dir).collect():
        assert_close_quantiles(row, prices.pop((row.siteid, row.adunitname)))
    assert not prices


def test_cpm_quantiles_for_slot_large_enough_to_require_approximation(spark):
    log_df = spark.range(300_000).selectExpr(
        "'s' siteid",
        "'top' adunitname",
        "1000 impressions",
        "double(id * 7 % 300000 + 1) revenue",
    )
    assert_close_quantiles(cpm_quantiles(log_df).first(), range(1, 300_001))


def test_sample_keeps_all_rows_for_ten_percent_of_sessions(spark, data_dir):
    exact_sql = """
        SELECT sess, count(*), count(DISTINCT (data_date, data_hour))
        FROM ad_log WHERE sess <> '' GROUP BY sess"""
    sessions = set(run_duckdb_query(data_dir, exact_sql))
    sampled = set(map(tuple, trial_session_sample_query(spark, data_dir).collect()))
    assert sampled <= sessions
    assert abs(len(sampled) - 0.1 * len(sessions)) <= 1 + 1.5 * math.sqrt(len(sessions))


def test_sampling_depends_only_on_session_id_and_seed(spark):
    rows = [request(sess=str(n)) for n in range(600)]

    def get_sampled_ids(rows, seed=0):
        sample_df = sample_sessions(frame(spark, rows), seed=seed)
        assert sample_df.columns == [*HOUR_KEYS, *FIELD_NAMES]
        return {int(row.sess) for row in sample_df.collect()}

    baseline_ids = get_sampled_ids(random.Random(0).sample(rows, len(rows)))
    assert get_sampled_ids(rows[:300]) == {n for n in baseline_ids if n < 300}
    assert get_sampled_ids(rows, seed=1) != baseline_ids
