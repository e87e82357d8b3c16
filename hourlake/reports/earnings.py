"""Revenue reports by site, ad unit, advertiser and line item.

Every report is an aggregation, so map-side partial aggregation handles skew from large sites.
Window functions run only on the aggregated rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    first,
    lit,
    row_number,
    struct,
    when,
)

from hourlake.functions.measures import per_thousand, safe_divide, total, total_revenue
from hourlake.functions.text import is_present, is_true, null_if_empty
from hourlake.operators.transform import select_typed
from hourlake.sources.tables import read_table


def site_daily_yield(log: DataFrame) -> DataFrame:
    """Compute traffic, fill rate, revenue, eCPM, page RPM and viewability per site and day."""
    typed_df = select_typed(
        log,
        *("siteid", "data_date", "isfilledrequest", "pvk", "sess"),
        *("impressions", "click", "revenue", "viewable", "measurable"),
    )
    daily_totals = typed_df.groupBy("siteid", "data_date").agg(
        count("*").alias("requests"),
        count_if(is_true("isfilledrequest")).alias("filled_requests"),
        count_distinct(null_if_empty("pvk")).alias("page_views"),
        count_distinct(null_if_empty("sess")).alias("sessions"),
        total("impressions").alias("impressions"),
        total("click").alias("clicks"),
        total_revenue(),
        total("viewable").alias("viewable"),
        total("measurable").alias("measurable"),
    )
    rates = {
        "fill_rate": safe_divide("filled_requests", "requests"),
        "ecpm": per_thousand("revenue", "impressions"),
        "page_rpm": per_thousand("revenue", "page_views"),
        "viewability": safe_divide("viewable", "measurable"),
    }
    return daily_totals.withColumns(rates).drop("viewable", "measurable")


def ad_unit_rollup(log: DataFrame) -> DataFrame:
    """Roll up requests, impressions, revenue and users by ad unit, parent unit and grand total."""
    df = select_typed(
        log, "topadunitid", "adunitid", "userid", "impressions", "revenue"
    )
    # A rollup of empty input has no grand total row. A zero-count placeholder guarantees one.
    placeholder = log.sparkSession.sql("SELECT 0 AS requests")
    padded = df.withColumn("requests", lit(1)).unionByName(
        placeholder, allowMissingColumns=True
    )
    return (
        padded.rollup("topadunitid", "adunitid")
        .agg(
            expr("decode(grouping_id(), 0, 'unit', 1, 'top', 'total') AS level"),
            F.sum("requests").alias("requests"),
            total("impressions").alias("impressions"),
            total_revenue(),
            count_distinct(null_if_empty("userid")).alias("users"),
        )
        .select(
            "level",
            "topadunitid",
            "adunitid",
            "requests",
            "impressions",
            "revenue",
            "users",
        )
        .filter("requests > 0 OR level = 'total'")
    )


def top_advertisers_per_site(log: DataFrame, top: int = 3) -> DataFrame:
    """Return each site's ``top`` advertisers by revenue, with their share of the site's revenue.

    The site subtotal is included as an extra row that ranks first. This lets Spark limit each site
    to ``top + 1`` rows before the window shuffle and scan the log only once.
    """
    valid_df = select_typed(
        log, "siteid", "advertiserid", "impressions", "revenue"
    ).filter(is_present("siteid") & col("advertiserid").isNotNull())
    totals = valid_df.groupingSets(
        [["siteid", "advertiserid"], ["siteid"]], "siteid", "advertiserid"
    ).agg(total("impressions").alias("impressions"), total_revenue())
    rank_window = Window.partitionBy("siteid").orderBy(
        col("advertiserid").isNotNull(), F.round("revenue", 9).desc(), "advertiserid"
    )
    site_revenue = first("revenue").over(Window.partitionBy("siteid").orderBy("place"))
    return (
        totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top + 1)
        .select(
            "siteid",
            expr("place - 1 AS revenue_rank"),
            *("advertiserid", "impressions", "revenue"),
            safe_divide("revenue", site_revenue).alias("revenue_share"),
        )
        .filter("revenue_rank > 0")
    )


def line_item_delivery(log: DataFrame) -> DataFrame:
    """Compute daily and cumulative delivery per line item, using its latest name on each day."""
    typed_df = select_typed(
        log,
        *("lineitemid", "data_date", "timeusec2", "lineitemname"),
        *("impressions", "click", "revenue"),
    )
    timestamped_name = when(
        is_present("lineitemname"), struct("timeusec2", "lineitemname")
    )
    cumulative_window = Window.partitionBy("lineitemid").orderBy("data_date")
    return (
        typed_df.filter("lineitemid IS NOT NULL")
        .groupBy("lineitemid", "data_date")
        .agg(
            F.max(timestamped_name)["lineitemname"].alias("lineitemname"),
            total("impressions").alias("impressions"),
            total("click").alias("clicks"),
            total_revenue(),
        )
        .select(
            "*",
            F.sum("impressions").over(cumulative_window).alias("impressions_to_date"),
            F.sum("revenue").over(cumulative_window).alias("revenue_to_date"),
        )
    )


def site_daily_yield_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily yield per site."""
    return site_daily_yield(read_table(spark, data_dir, "ad_log"))


def ad_unit_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests and revenue per ad unit, with subtotals and a grand total."""
    return ad_unit_rollup(read_table(spark, data_dir, "ad_log"))


def top_advertisers_per_site_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's top three advertisers by revenue."""
    return top_advertisers_per_site(read_table(spark, data_dir, "ad_log"))


def line_item_delivery_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and cumulative delivery per line item."""
    return line_item_delivery(read_table(spark, data_dir, "ad_log"))
