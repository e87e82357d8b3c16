"""Tests that models are accurate on held-out days, with no leakage from those days into training."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from hourlake.models import outcomes
from hourlake.models.floor_prices import (
    floor_price_backtest_query,
    fit_floor_price_policy,
    floor_price_policy_query,
)
from hourlake.models.outcomes import OUTCOMES, QUERY_FIRST_SCORED_DAY
from hourlake.models.volume import (
    hourly_volume_forecast_query,
    flag_incomplete_hours,
    incomplete_hours_query,
    forecast_volume,
)
from hourlake.operators.hours import Hour
from hourlake.sources.tables import read_table
from tests.compare import run_duckdb_query
from tests.rows import add_parquet_file, request

LABEL_FILTERS = {
    "viewability": "measurable = 1 AND viewable IN (0, 1)",
    "click": "impressions > 0 AND click IN (0, 1)",
    "price": "impressions > 0 AND money > 0",
}


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def compute_auc(labels, scores):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


@pytest.fixture
def log_of(spark, tmp_path_factory):
    return lambda rows: spark.read.parquet(
        add_parquet_file(tmp_path_factory.mktemp("log"), rows)
    )


def test_viewability_model_accuracy_on_held_out_days(spark, large_sample_dir):
    scored_pdf = to_pandas(outcomes.viewability_model_query(spark, large_sample_dir))
    assert compute_auc(scored_pdf.viewable, scored_pdf.probability) >= 0.70
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.viewable.mean(), abs=0.08
    )


def test_click_model_accuracy_on_held_out_days(spark, large_sample_dir):
    scored_pdf = to_pandas(outcomes.click_model_query(spark, large_sample_dir))
    assert compute_auc(scored_pdf.click, scored_pdf.probability) >= 0.62
    assert 0.6 <= scored_pdf.probability.mean() / scored_pdf.click.mean() <= 1.6


def test_cpm_model_beats_baseline_on_held_out_days(spark, large_sample_dir):
    scored_pdf = to_pandas(outcomes.cpm_model_query(spark, large_sample_dir))
    training_sql = f"FROM typed_log WHERE {LABEL_FILTERS['price']} AND data_date < '{QUERY_FIRST_SCORED_DAY}'"
    [(baseline,)] = run_duckdb_query(
        large_sample_dir, f"SELECT avg(ln(1000 * money / impressions)) {training_sql}"
    )
    error = np.linalg.norm(np.log(scored_pdf.cpm / scored_pdf.predicted_cpm))
    assert error <= 0.85 * np.linalg.norm(np.log(scored_pdf.cpm) - baseline)


@pytest.mark.parametrize("name", OUTCOMES)
def test_saved_model_trained_before_held_out_days_matches_backtest(
    spark, awkward_dir, tmp_path, name
):
    log_df = read_table(spark, awkward_dir, "ad_log")
    outcome = OUTCOMES[name]
    is_training_day = col("data_date") < QUERY_FIRST_SCORED_DAY
    outcomes.train(log_df.where(is_training_day), outcome, str(tmp_path / "stored"))
    holdout_df = outcome.observed(log_df.where(~is_training_day), *outcome.inputs)
    model = outcomes.load(outcome, str(tmp_path / "stored"))
    predictions = sorted(
        row[0] for row in outcomes.predict(holdout_df, outcome, model, []).collect()
    )

    backtest_df = outcomes.backtest(
        log_df, outcome, QUERY_FIRST_SCORED_DAY, str(tmp_path / "backtest")
    )
    assert sorted(row[-1] for row in backtest_df.collect()) == pytest.approx(
        predictions
    )
    holdout_sql = f"FROM typed_log WHERE {LABEL_FILTERS[name]} AND data_date >= '{QUERY_FIRST_SCORED_DAY}'"
    assert len(predictions) == len(run_duckdb_query(awkward_dir, holdout_sql))
    assert 0 < predictions[0] <= predictions[-1] < (1 if outcome.is_chance else np.inf)


@pytest.mark.parametrize("name", ["click", "price"])
def test_backtest_handles_empty_training_set(log_of, tmp_path, name):
    log_df = log_of([request(impressions="1", click="0", revenue="0.002")])
    scored_df = outcomes.backtest(
        log_df, OUTCOMES[name], date(2020, 1, 1), str(tmp_path / "model")
    )
    assert 0 < scored_df.first()[-1] < np.inf


def test_cpm_model_fits_very_high_prices(log_of, tmp_path):
    rows = [
        request(
            Hour(date(2024, 4, day), 0),
            adunitname=slot,
            impressions="1",
            revenue=revenue,
        )
        for day in (7, 8)
        for slot, revenue in [("side", "2e3"), ("top", "2e4")] * 600
    ]
    outliers = [rows[0] | {"revenue": revenue} for revenue in ("1e308", "5e-324")]
    log_df = log_of(rows + outliers)
    model_path = str(tmp_path / "model")
    scored_pdf = to_pandas(
        outcomes.backtest(log_df, OUTCOMES["price"], date(2024, 4, 8), model_path)
    )
    error = np.linalg.norm(np.log(scored_pdf.cpm / scored_pdf.predicted_cpm))
    assert error <= 0.2 * np.linalg.norm(
        np.log(scored_pdf.cpm) - np.log(scored_pdf.cpm).mean()
    )


def test_volume_forecast_beats_baseline_on_held_out_day(spark, large_sample_dir):
    forecast_pdf = to_pandas(hourly_volume_forecast_query(spark, large_sample_dir))
    baseline_sql = """
        WITH earlier AS (FROM ad_log WHERE data_date < '2024-04-09')
        SELECT adunitname, count(*) / (SELECT 24 * count(DISTINCT data_date) FROM earlier)
        FROM earlier GROUP BY adunitname"""
    baseline = forecast_pdf.adunitname.map(
        dict(run_duckdb_query(large_sample_dir, baseline_sql))
    )
    error = (forecast_pdf.expected_rows - forecast_pdf.actual_rows).abs().mean()
    assert error <= 0.8 * (baseline - forecast_pdf.actual_rows).abs().mean()


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_forecast_covers_every_known_slot_and_hour(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actuals_sql = """
        SELECT adunitname, h::INTEGER, count(*) FILTER (data_date = '2024-04-09' AND data_hour = h)
        FROM (SELECT *, unnest(range(24)) AS h FROM ad_log WHERE adunitname <> '')
        GROUP BY adunitname, h HAVING min(data_date) < '2024-04-09'"""
    forecast = hourly_volume_forecast_query(spark, data_dir).collect()
    assert sorted(row[:3] for row in forecast) == sorted(
        run_duckdb_query(data_dir, actuals_sql)
    )
    assert all(0 <= row.expected_rows < np.inf for row in forecast)
    hours = incomplete_hours_query(spark, data_dir).collect()
    assert sum(row.actual_rows for row in hours) == sum(
        row.actual_rows for row in forecast
    )


def test_outage_is_flagged_without_affecting_forecast(log_of):
    today = date(2024, 4, 9)
    missing_counts = {
        (today, 1, "top"): 100,
        (today, 1, "side"): 30,
        (today, 2, "side"): 40,
    }
    rows = [
        request(Hour(day, hour), adunitname=slot)
        for day in (today - timedelta(days_ago) for days_ago in range(3))
        for hour in range(3)
        for slot, baseline_count in [("top", 120), ("side", 40)]
        for _ in range(baseline_count - missing_counts.get((day, hour, slot), 0))
    ]
    hours = (
        flag_incomplete_hours(forecast_volume(log_of(rows), today))
        .orderBy("data_hour")
        .take(4)
    )
    assert [row.expected_rows for row in hours] == pytest.approx([160, 160, 160, 0])
    assert [row.incomplete for row in hours] == [False, True, False, False]
    assert [row.short_slots for row in hours] == [0, 2, 1, 0]


def test_past_spike_in_normally_empty_hour_causes_no_false_positive(log_of):
    days = [date(2024, 4, day) for day in range(3, 10)]
    rows = [request(Hour(day, 0), adunitname="top") for day in days]
    rows += [request(Hour(days[2], 1), adunitname="top")] * 500
    hours = (
        flag_incomplete_hours(forecast_volume(log_of(rows), days[-1]))
        .orderBy("data_hour")
        .take(2)
    )
    assert [(row.expected_rows, row.incomplete) for row in hours] == [
        (1, False),
        (0, False),
    ]


def simulate_auctions(rng, site, floors, max_bid, **fields):
    """Yield synthetic requests for one buyer who pays the floor if a uniform random bid meets it."""
    placement = {
        "siteid": site,
        "adunitname": "top",
        "devicecategory": "Phone",
        **fields,
    }
    for floor in floors:
        is_filled = rng.uniform(0, max_bid) >= floor
        outcome = {
            "isfilledrequest": str(is_filled),
            "revenue": str(floor * is_filled / 1000),
        }
        yield request(sellerreserveprice=str(floor), **placement, **outcome)


def test_floor_policy_finds_known_optimal_floor(log_of):
    rng = random.Random(3)
    floors = [0.5, 0.5, 1, 2, 3]
    rows = [
        *simulate_auctions(rng, "rich", floors * 4_000, 4),
        *simulate_auctions(rng, "poor", floors * 1_500, 2),
    ]
    rows += simulate_auctions(rng, "new", [0.5] * 20, 4)
    policy = {row.siteid: row for row in fit_floor_price_policy(log_of(rows)).collect()}
    # With uniform bids, the optimal floor is max_bid / 2, for an expected RPM of max_bid / 4.
    assert [policy[site].floor_price for site in ("rich", "poor", "new")] == [2, 1, 2]
    assert policy["rich"].current_floor == 0.5
    assert policy["rich"].expected_rpm == pytest.approx(1, rel=0.1)
    assert policy["rich"].expected_fill_rate == pytest.approx(0.5, abs=0.05)


def test_floor_policy_does_not_clip_values_and_allows_zero_floor(log_of):
    def make_requests(slot, count, floor, revenue):
        placement = {"siteid": "s", "adunitname": slot, "devicecategory": "Phone"}
        return [request(**placement, sellerreserveprice=floor, revenue=revenue)] * count

    rows = make_requests("large", 900, "1.25", "900") + make_requests(
        "large", 600, "2", "2000"
    )
    rows += make_requests("open", 900, "0.5", "0.001") + make_requests(
        "open", 600, None, "0.002"
    )
    rows += make_requests("extreme", 9, "3e6", "1") + make_requests(
        "extreme", 1, "0.123456", "1e308"
    )
    policy = fit_floor_price_policy(log_of(rows)).collect()
    floors_by_slot = {
        row.adunitname: (row.current_floor, row.floor_price) for row in policy
    }
    assert floors_by_slot == {
        "large": (1.25, 2),
        "open": (0.5, 0),
        "extreme": (3e6, 3e6),
    }


def test_floor_policy_does_not_reduce_revenue_on_held_out_days(spark, large_sample_dir):
    totals = to_pandas(floor_price_backtest_query(spark, large_sample_dir)).sum(
        numeric_only=True
    )
    assert totals.judged_requests > totals.requests / 2
    assert totals.policy_revenue >= totals.current_revenue


def test_floor_policy_keeps_current_floor_when_uplift_is_noise(log_of):
    rng = random.Random(4)
    rows = [
        request(
            **{"siteid": "s", "adunitname": f"slot {slot}", "devicecategory": "Phone"},
            sellerreserveprice=rng.choice(["0.1", "0.2", "0.3", "0.4"]),
            revenue=str(rng.lognormvariate(1, 0.8) / 1000),
        )
        for slot in range(40)
        for _ in range(500)
    ]
    policy = fit_floor_price_policy(log_of(rows)).collect()
    assert sum(row.floor_price == row.current_floor for row in policy) >= 38


def test_floor_policy_controls_for_traffic_quality(log_of):
    def make_requests(count, floor, bid, cpm):
        placement = {"siteid": "s", "adunitname": "top", "devicecategory": "Phone"}
        auction_fields = {
            "sellerreserveprice": floor,
            "hb_bidder": '["b"]',
            "hb_pb": f'["{bid}"]',
        }
        return [request(**placement, **auction_fields, revenue=str(cpm / 1000))] * count

    low_floor_rows = make_requests(3_000, "0.5", "1.00", 1) + make_requests(
        500, "0.5", "9.00", 9
    )
    high_floor_rows = make_requests(600, "2", "1.00", 0.7) + make_requests(
        3_000, "2", "9.00", 7
    )
    policy = fit_floor_price_policy(log_of(low_floor_rows + high_floor_rows)).first()
    assert (policy.current_floor, policy.floor_price) == (2, 0.5)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_floor_policy_is_valid_for_every_dataset(spark, request, tables):
    policy = floor_price_policy_query(spark, request.getfixturevalue(tables)).collect()
    assert len({row[:3] for row in policy}) == len(policy)
    for row in policy:
        assert row.floor_price >= 0 and 0 <= row.expected_fill_rate <= 1
        assert row.current_rpm <= row.expected_rpm < np.inf
