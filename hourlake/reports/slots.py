"""Ad slot reports: header bidding, yield by refresh and size, CPM quantiles and video errors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    explode_outer,
    expr,
    get,
    percentile_approx,
    posexplode_outer,
    transform,
    when,
)

from hourlake.functions.measures import per_thousand, safe_divide, total, total_revenue
from hourlake.functions.text import null_if_empty, tidy
from hourlake.operators.prices import bid_prices, paid_rows
from hourlake.operators.transform import select_typed
from hourlake.sources.tables import read_table

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def header_bidder_report(log: DataFrame) -> DataFrame:
    """Compute bid counts, price statistics and top-bid counts per day and header bidder."""
    top_bid_index_expr = "array_position(prices, array_max(prices)) - 1 AS top_place"
    return (
        select_typed(log, "data_date", "hb_bidder", "hb_pb")
        .withColumn("prices", bid_prices())
        .selectExpr("data_date", "hb_bidder", "prices", top_bid_index_expr)
        .select("*", posexplode_outer("hb_bidder").alias("place", "bidder"))
        .filter("bidder IS NOT NULL")
        .withColumn("price", get("prices", "place"))
        .groupBy("data_date", "bidder")
        .agg(
            count("*").alias("bids"),
            count("price").alias("priced_bids"),
            expr("count_if(place = top_place) AS top_bids"),
            avg("price").alias("mean_price"),
            F.max("price").alias("max_price"),
        )
    )


def refresh_yield(log: DataFrame) -> DataFrame:
    """Compute eCPM, viewability and eCPM relative to first load per slot name and refresh count."""
    metric_cols = ["impressions", "viewable", "measurable"]
    refresh_count_expr = (
        r"CASE WHEN first RLIKE r'^[0-9]{1,9}\z' THEN int(first) END AS refresh_count"
    )
    refresh_stats = (
        _aggregate_then_cast(log, ["adunitname", "refresh"], metric_cols)
        .withColumn("first", get("refresh", 0))
        .groupBy("adunitname", expr(refresh_count_expr))
        .agg(
            *(total(name).alias(name) for name in ("requests", "revenue", *metric_cols))
        )
        .select(
            *("adunitname", "refresh_count", "requests", "impressions", "revenue"),
            per_thousand("revenue", "impressions").alias("ecpm"),
            safe_divide("viewable", "measurable").alias("viewability"),
        )
    )
    initial_ecpm = expr(
        "max(if(refresh_count = 0, ecpm, NULL)) OVER (PARTITION BY adunitname)"
    )
    return refresh_stats.withColumn("ecpm_ratio", safe_divide("ecpm", initial_ecpm))


def requested_size_yield(log: DataFrame) -> DataFrame:
    """Compute delivery rate and revenue per slot name and requested ad size."""
    requested_sizes = array_distinct(transform("requestedadunitsizes", tidy))
    is_delivered = col("ad_size") == tidy("creativesizedelivered")
    return (
        _aggregate_then_cast(
            log, ["adunitname", "requestedadunitsizes", "creativesizedelivered"], []
        )
        .withColumn("ad_size", explode_outer(requested_sizes))
        .filter("ad_size IS NOT NULL")
        .groupBy("adunitname", "ad_size")
        .agg(
            F.sum("requests").alias("requests"),
            total(when(is_delivered, col("requests"))).alias("delivered_requests"),
            total(when(is_delivered, col("revenue"))).alias("revenue"),
        )
        .withColumn("delivery_rate", safe_divide("delivered_requests", "requests"))
    )


def video_error_rates(log: DataFrame) -> DataFrame:
    """Compute the share of each advertiser's video requests affected by each VAST error.

    Every request is also counted under a null error name, which gives the advertiser's total in
    the same scan.
    """
    error_names_expr = (
        "array_distinct(array_append(coalesce(vasterrornames, array()), NULL))"
    )
    error_counts = (
        select_typed(log, "advertiserid", "videoposition", "vasterrornames", "siteid")
        .filter("videoposition > 0 AND advertiserid IS NOT NULL")
        .selectExpr(
            "advertiserid", "siteid", f"explode({error_names_expr}) AS error_name"
        )
        .groupBy("advertiserid", "error_name")
        .agg(
            count("*").alias("error_requests"),
            count_distinct(null_if_empty("siteid")).alias("sites"),
        )
    )
    total_requests = F.max("error_requests").over(Window.partitionBy("advertiserid"))
    return (
        error_counts.withColumn("video_requests", total_requests)
        .filter("error_name IS NOT NULL")
        .select(
            *("advertiserid", "error_name", "error_requests", "video_requests"),
            safe_divide("error_requests", "video_requests").alias("error_rate"),
            "sites",
        )
    )


def cpm_quantiles(log: DataFrame) -> DataFrame:
    """Compute approximate quantiles of paid CPM per site and slot name."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("cpm", list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        paid_rows(log, "siteid", "adunitname")
        .groupBy("siteid", "adunitname")
        .agg(
            count("*").alias("priced_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _aggregate_then_cast(
    log: DataFrame, keys: list[str], metric_cols: list[str]
) -> DataFrame:
    """Aggregate requests, revenue and ``metric_cols`` by the raw ``keys``, then cast the keys.

    A low-cardinality list column is thus parsed once per group instead of once per row.
    """
    totals = (
        select_typed(log, "revenue", *metric_cols, unchanged=keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("requests"),
            total_revenue(),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
    )
    return select_typed(totals, *keys, unchanged=["requests", "revenue", *metric_cols])


def header_bidder_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily bids, prices and top bids per header bidder."""
    return header_bidder_report(read_table(spark, data_dir, "ad_log"))


def refresh_yield_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how eCPM and viewability change as a slot is refreshed."""
    return refresh_yield(read_table(spark, data_dir, "ad_log"))


def requested_size_yield_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery rate and revenue for each slot's requested ad sizes."""
    return requested_size_yield(read_table(spark, data_dir, "ad_log"))


def video_error_rates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report video ad error rates per advertiser."""
    return video_error_rates(read_table(spark, data_dir, "ad_log"))


def approx_cpm_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate CPM quantiles per site and slot."""
    return cpm_quantiles(read_table(spark, data_dir, "ad_log"))
