"""CPM (cost per thousand) prices for paid impressions and header bids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from hourlake.functions.measures import finite_or_null, per_thousand
from hourlake.operators.transform import select_typed


def paid_rows(log: DataFrame, *names: str) -> DataFrame:
    """Return the named fields and the price for rows with positive impressions and revenue.

    The price is returned as ``cpm`` and as ``log_cpm``, which is finite for any finite revenue.
    """
    typed_df = select_typed(log, *names, "impressions", "revenue")
    paid_df = typed_df.filter(
        (col("impressions") > 0) & (finite_or_null("revenue") > 0)
    )
    log_cpm = expr("ln(1000) + ln(revenue) - ln(impressions) AS log_cpm")
    return paid_df.select(
        *names, per_thousand("revenue", "impressions").alias("cpm"), log_cpm
    )


def bid_prices() -> Column:
    """Parse a price per ``hb_bidder`` element of typed rows; null without a bidder or a valid price."""
    return expr(
        "zip_with(hb_bidder, hb_pb, (bidder, price) -> CASE WHEN bidder IS NOT NULL "
        r"AND price RLIKE r'^[0-9]++(?:\.[0-9]++)?\z' THEN double(price) END)"
    )
