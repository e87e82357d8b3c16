"""Tests that reports return the same rows from the typed lake as from the raw log."""

import pytest

from hourlake.plans.publish import backfill
from hourlake.reports import audience, earnings, inventory, sessions, slots
from hourlake.sources.hour_folders import Lake
from hourlake.sources.tables import read_table
from tests.compare import assert_same_rows

REPORTS = [
    audience.identity_clusters,
    audience.request_burst_users,
    audience.segment_overlap,
    earnings.ad_unit_rollup,
    earnings.line_item_delivery,
    earnings.site_daily_yield,
    earnings.top_advertisers_per_site,
    inventory.frequent_targeting_sets,
    inventory.frequent_targeting_values,
    sessions.ab_group_comparison,
    sessions.campaign_session_revenue,
    slots.cpm_quantiles,
    slots.header_bidder_report,
    slots.refresh_yield,
    slots.requested_size_yield,
    slots.video_error_rates,
]


@pytest.fixture(scope="module")
def raw_and_lake(spark, awkward_dir, tmp_path_factory):
    raw_df = read_table(spark, awkward_dir, "ad_log")
    lake = Lake(spark, tmp_path_factory.mktemp("lake"))
    backfill(raw_df, lake)
    return raw_df, lake.read()


@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_between_raw_log_and_lake(raw_and_lake, report):
    raw_report_df, lake_report_df = map(report, raw_and_lake)
    assert lake_report_df.dtypes == raw_report_df.dtypes
    assert_same_rows(lake_report_df.collect(), raw_report_df.collect())
