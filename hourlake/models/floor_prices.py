"""Learn the revenue-maximising floor price for each site, slot and device.

A higher floor lowers the fill rate but may raise prices, and buyer response is observable only for
floors that were actually used. The policy therefore compares observed floors by actual revenue:

1. Each request gets a baseline revenue (``par``): the mean for its slot, device and header bid
   level, scaled by its site's overall performance. Neither factor depends on the floor, so
   normalising by the baseline controls for floors that were set on higher-quality traffic.
2. Each floor's revenue index (revenue / baseline) is computed per market, meaning a slot and device
   across all sites.
3. A site's candidates are its observed floors plus the market's best. Its own estimates are shrunk
   towards the market indexes, with less shrinkage as its traffic grows.
4. The current floor changes only if the gain is both large enough and statistically significant.

Floors are not rounded or bucketed. A request without a valid floor is treated as having floor 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    hypot,
    lit,
    log2,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from hourlake.functions.casts import parse_double
from hourlake.functions.measures import finite_or_null, safe_divide, total
from hourlake.functions.text import is_present, is_true, tidy
from hourlake.models.outcomes import QUERY_FIRST_SCORED_DAY
from hourlake.operators.partitioning import ensure_min_parallelism
from hourlake.operators.prices import bid_prices
from hourlake.operators.transform import select_typed
from hourlake.scratch import materialize, store, temporary_folder
from hourlake.sources.tables import read_table

_MARKET_KEYS = ["adunitname", "devicecategory"]
_PLACEMENT_KEYS = ["siteid", *_MARKET_KEYS]
_CURRENT = [*_MARKET_KEYS, "current_floor"]
_CHOSEN = [*_MARKET_KEYS, "floor_price"]
_MEASURES = ["requests", "fills", "revenue", "par", "squared_error"]

# Significance threshold in standard errors, corrected for multiple comparisons: the best of a dozen
# floors is picked in many markets, and a 5% family-wise error rate over 1,000 tests needs about 4.
_CONFIDENCE_Z_SCORE = 4
# Prior for a site's revenue multiplier, as a number of pseudo-requests with average revenue.
_SITE_PRIOR_REQUESTS = 10


def fit_floor_price_policy(
    log_df: DataFrame, prior_requests: int = 500, min_gain: float = 0.02
) -> DataFrame:
    """Return the most used and recommended floors per site, slot and device, with their RPM.

    Prices and revenue are per thousand requests. A site's own requests at a floor are weighted
    against a market prior of ``prior_requests``. ``min_gain`` is the relative improvement over the
    current floor that a new floor must exceed.
    """
    floor_stats_df = _compute_floor_stats(log_df)
    rpm_lower_bound = _lower_confidence_bound("option.rpm", "option.error")
    gain = expr("best.rpm - used.rpm")
    exceeds_min_gain = gain > min_gain * F.abs("used.rpm")
    is_significant = gain > _CONFIDENCE_Z_SCORE * hypot("best.error", "used.error")
    return (
        _build_candidate_floors(floor_stats_df, prior_requests)
        .groupBy(_PLACEMENT_KEYS)
        .agg(
            F.sum("requests").alias("requests"),
            expr("max_by(option, struct(requests, -option.floor)) AS used"),
            expr(f"max_by(option, struct({rpm_lower_bound}, -option.floor)) AS best"),
        )
        .withColumn(
            "chosen",
            when(exceeds_min_gain & is_significant, col("best")).otherwise(col("used")),
        )
        .selectExpr(
            *_PLACEMENT_KEYS,
            "requests",
            "used.floor AS current_floor",
            "used.rpm AS current_rpm",
            "chosen.floor AS floor_price",
            "chosen.rpm AS expected_rpm",
            "chosen.fill_rate AS expected_fill_rate",
        )
    )


def estimate_holdout_gain(policy_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Estimate the policy's revenue on holdout requests, per slot and device.

    Each placement's baseline is multiplied by a floor's market index in ``holdout_df``, once for
    the current floor and once for the recommended one. Requests count towards ``judged_requests``
    only if both floors were observed in their market in the holdout data.
    """
    floor_stats_df = _compute_floor_stats(holdout_df)
    indexes_df = _compute_market_stats(floor_stats_df).select(
        *_MARKET_KEYS, "floor", "market_index"
    )
    placements_df = floor_stats_df.groupBy(_PLACEMENT_KEYS).agg(
        *(F.sum(n).alias(n) for n in ("requests", "par"))
    )
    is_evaluable = expr("current_index IS NOT NULL AND policy_index IS NOT NULL")

    def sum_evaluable(expression: str, name: str) -> Column:
        return total(when(is_evaluable, expr(expression))).alias(name)

    return (
        placements_df.join(policy_df.drop("requests"), _PLACEMENT_KEYS, "left")
        .join(indexes_df.toDF(*_CURRENT, "current_index"), _CURRENT, "left")
        .join(indexes_df.toDF(*_CHOSEN, "policy_index"), _CHOSEN, "left")
        .groupBy(_MARKET_KEYS)
        .agg(
            F.sum("requests").alias("requests"),
            sum_evaluable("requests", "judged_requests"),
            sum_evaluable(
                "if(floor_price = current_floor, 0, requests)", "changed_requests"
            ),
            sum_evaluable("par * current_index", "current_revenue"),
            sum_evaluable("par * policy_index", "policy_revenue"),
        )
    )


def _compute_floor_stats(log_df: DataFrame) -> DataFrame:
    with temporary_folder(log_df.sparkSession, "floor-trials") as folder:
        trials_df = _with_baseline_revenue(
            store(_aggregate_trials(log_df), f"{folder}/trials")
        )
        return materialize(_sum_by_floor(trials_df, _PLACEMENT_KEYS), "floors-tried")


def _lower_confidence_bound(estimate: str, std_error: str) -> str:
    """Return SQL for the lower confidence bound of ``estimate``.

    Casting to single precision turns rounding differences into ties, which the lower floor wins.
    """
    return f"nanvl(float({estimate} - {_CONFIDENCE_Z_SCORE} * {std_error}), NULL)"


def _build_candidate_floors(
    floor_stats_df: DataFrame, prior_requests: int
) -> DataFrame:
    """Build an ``option`` struct for each placement's observed floors and its market's best."""
    site_requests = coalesce("requests", lit(0))
    weight = site_requests / (site_requests + prior_requests)

    def shrink_to_prior(estimate: Column, prior: Column) -> Column:
        return coalesce(weight * estimate + (1 - weight) * prior, prior)

    def sum_over_placement(expression: str) -> Column:
        return F.sum(expr(expression)).over(Window.partitionBy(*_PLACEMENT_KEYS))

    site_multiplier = coalesce(
        safe_divide(
            sum_over_placement("revenue"), sum_over_placement("par * market_index")
        ),
        lit(1),
    )
    revenue_index = shrink_to_prior(
        safe_divide("revenue", "par"), site_multiplier * col("market_index")
    )
    site_error = sqrt(col("request_variance") * site_requests) / (
        site_requests + prior_requests
    )
    market_error = (1 - weight) * site_multiplier * sqrt("market_variance")
    baseline_rpm = 1000 * sum_over_placement("par") / sum_over_placement("requests")
    candidate = struct(
        "floor",
        (baseline_rpm * revenue_index).alias("rpm"),
        (baseline_rpm * hypot(site_error, market_error)).alias("error"),
        shrink_to_prior(safe_divide("fills", "requests"), col("market_fill")).alias(
            "fill_rate"
        ),
    )
    markets_df = materialize(_compute_market_stats(floor_stats_df), "markets")
    index_lower_bound = _lower_confidence_bound("market_index", "sqrt(market_variance)")
    best_floor = expr(f"max_by(floor, struct({index_lower_bound}, -floor)) AS floor")
    return (
        floor_stats_df.select(_PLACEMENT_KEYS)
        .distinct()
        .join(markets_df.groupBy(_MARKET_KEYS).agg(best_floor), _MARKET_KEYS)
        .unionByName(floor_stats_df.select(*_PLACEMENT_KEYS, "floor"))
        .distinct()
        .join(markets_df, [*_MARKET_KEYS, "floor"])
        .join(floor_stats_df, [*_PLACEMENT_KEYS, "floor"], "left")
        .select(*_PLACEMENT_KEYS, "requests", candidate.alias("option"))
    )


def _compute_market_stats(floor_stats_df: DataFrame) -> DataFrame:
    """Compute fill rate, revenue index, and index and per-request variance by market and floor.

    The index variance is the larger of the floor's own and the pooled market estimate, so that
    neither one outlier nor a few identical sales can understate a floor's uncertainty.
    """
    requests, baseline, squared_error = (
        F.sum(name).over(Window.partitionBy(*_MARKET_KEYS))
        for name in ("requests", "par", "squared_error")
    )
    floor_variance = safe_divide("squared_error", col("par") ** 2)
    pooled_variance = safe_divide("request_variance", "requests")
    return (
        _sum_by_floor(floor_stats_df, _MARKET_KEYS)
        .withColumn(
            "request_variance", safe_divide(requests * squared_error, baseline**2)
        )
        .select(
            *(*_MARKET_KEYS, "floor", "request_variance"),
            safe_divide("fills", "requests").alias("market_fill"),
            coalesce(safe_divide("revenue", "par"), lit(1)).alias("market_index"),
            greatest(floor_variance, pooled_variance).alias("market_variance"),
        )
    )


def _sum_by_floor(trials_df: DataFrame, keys: list[str]) -> DataFrame:
    return trials_df.groupBy(*keys, "floor").agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )


def _aggregate_trials(log_df: DataFrame) -> DataFrame:
    """Aggregate requests, fills and revenue by placement, floor and highest header bid level.

    Bid levels are log-scale buckets, a factor of sqrt(2) apart.
    """
    requests_df = (
        select_typed(
            log_df,
            *_PLACEMENT_KEYS,
            *("sellerreserveprice", "hb_bidder", "hb_pb", "isfilledrequest", "revenue"),
        )
        .withColumn("devicecategory", tidy("devicecategory"))
        .withColumn("floor", expr(parse_double("sellerreserveprice")))
        .filter(
            is_present("siteid")
            & is_present("adunitname")
            & is_present("devicecategory")
        )
    )
    revenue = finite_or_null("revenue")
    bid_level = floor(2 * log2(array_max(bid_prices())))
    return requests_df.groupBy(
        *_PLACEMENT_KEYS,
        when(finite_or_null("floor") > 0, col("floor")).otherwise(0.0).alias("floor"),
        coalesce(bid_level.cast("string"), lit("none")).alias("bid_level"),
    ).agg(
        count("*").alias("requests"),
        count_if(is_true("isfilledrequest")).alias("fills"),
        total(revenue).alias("revenue"),
        total(revenue**2).alias("squares"),
    )


def _with_baseline_revenue(trials_df: DataFrame) -> DataFrame:
    """Add ``par``, the expected revenue of the requests given their market, bid level and site."""
    keys = [*_MARKET_KEYS, "bid_level"]
    means_df = trials_df.groupBy(keys).agg(
        expr("greatest(sum(revenue) / sum(requests), 0) AS usual")
    )
    joined_df = trials_df.join(means_df, keys)
    lift = zeroifnull(safe_divide(F.sum("revenue"), expr("sum(requests * usual)")) - 1)
    weight = F.sum("requests") / (F.sum("requests") + _SITE_PRIOR_REQUESTS)
    sites_df = joined_df.groupBy("siteid").agg(
        greatest(1 + weight * lift, lit(0)).alias("level")
    )
    scaled_df = joined_df.join(sites_df, "siteid").withColumn(
        "mean", expr("usual * level")
    )
    return scaled_df.selectExpr(
        "*",
        "requests * mean AS par",
        "greatest(squares - mean * (2 * revenue - requests * mean), 0) AS squared_error",
    )


def floor_price_policy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the revenue-maximising floor price per site, slot and device."""
    return fit_floor_price_policy(
        ensure_min_parallelism(read_table(spark, data_dir, "ad_log"))
    )


def floor_price_backtest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit floors on the earlier days and compare their holdout revenue with the current floors'."""
    log_df = read_table(spark, data_dir, "ad_log")
    is_training = col("data_date") < QUERY_FIRST_SCORED_DAY
    return estimate_holdout_gain(
        fit_floor_price_policy(log_df.filter(is_training)), log_df.filter(~is_training)
    )
