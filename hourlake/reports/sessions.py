"""Session revenue reports by A/B test group and acquisition campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, get, sqrt, var_samp, when

from hourlake.functions.measures import per_thousand, safe_divide, total_revenue
from hourlake.functions.text import is_present, tidy
from hourlake.operators.transform import select_typed
from hourlake.scratch import materialize
from hourlake.sources.tables import read_table


def ab_group_comparison(log: DataFrame, control: str = "control") -> DataFrame:
    """Compute each A/B group's revenue per session, with lift and Welch's t against ``control``.

    Every row is also assigned to a null group, which gives each session's total revenue in the
    same scan of the log.
    """
    groups_expr = "array_distinct(array_append(coalesce(abgroup, array()), NULL))"
    session_revenue_expr = (
        "max(if(ab_group IS NULL, revenue, NULL)) OVER (PARTITION BY sess)"
    )
    group_stats = materialize(
        select_typed(log, "sess", "abgroup", "revenue")
        .filter(is_present("sess"))
        .selectExpr("sess", "revenue", f"explode({groups_expr}) AS ab_group")
        .groupBy("sess", "ab_group")
        .agg(total_revenue())
        .withColumn("revenue", expr(session_revenue_expr))
        .filter("ab_group IS NOT NULL")
        .groupBy("ab_group")
        .agg(
            count("*").alias("sessions"),
            avg("revenue").alias("mean_revenue"),
            var_samp("revenue").alias("variance"),
        ),
        "test-groups",
    )
    mean = col("mean_revenue")
    std_err_sq = expr("variance / sessions")
    is_control = col("ab_group") == control
    baseline = group_stats.filter(is_control).select(mean, std_err_sq).first() or (
        None,
        None,
    )
    control_mean, control_std_err_sq = (
        when(~is_control, x).cast("double") for x in baseline
    )
    return group_stats.select(
        *("ab_group", "sessions", "mean_revenue"),
        sqrt("variance").alias("stddev_revenue"),
        (safe_divide(mean, control_mean) - 1).alias("lift"),
        safe_divide(mean - control_mean, sqrt(std_err_sq + control_std_err_sq)).alias(
            "t_value"
        ),
    )


def campaign_session_revenue(log: DataFrame) -> DataFrame:
    """Aggregate sessions, requests and revenue by each session's first-touch UTM tags."""
    utm_tags = ["source", "medium", "campaign"]
    requests = (
        select_typed(
            log, "sess", "timeusec2", "revenue", *(f"utm_{tag}" for tag in utm_tags)
        )
        .filter(is_present("sess"))
        .withColumns({tag: get(f"utm_{tag}", 0) for tag in utm_tags})
        .withColumns({tag: tidy(tag) for tag in utm_tags})
    )
    # Structs sort nulls first, so precede each field with an IS NULL flag to sort nulls last.
    sort_key = ", ".join(
        f"{field} IS NULL, {field}" for field in ("timeusec2", *utm_tags)
    )
    sessions = requests.groupBy("sess").agg(
        expr(f"min(if(source IS NULL, NULL, struct({sort_key}))) AS arrival"),
        count("*").alias("requests"),
        total_revenue(),
    )
    return (
        sessions.groupBy(*(col(f"arrival.{tag}").alias(tag) for tag in utm_tags))
        .agg(
            count("*").alias("sessions"),
            F.sum("requests").alias("requests"),
            total_revenue(),
        )
        .withColumn("session_rpm", per_thousand("revenue", "sessions"))
    )


def ab_group_comparison_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each A/B group's revenue per session with the control group's."""
    return ab_group_comparison(read_table(spark, data_dir, "ad_log"))


def campaign_session_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session revenue by campaign, using first-touch attribution."""
    return campaign_session_revenue(read_table(spark, data_dir, "ad_log"))
