"""Metric helpers shared by all reports. Empty sums are 0, and division by zero yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite doubles with null so they do not propagate into calculations."""
    return expr(f"CASE WHEN abs({col_name}) < double('Infinity') THEN {col_name} END")


def total(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def total_revenue() -> Column:
    return total(finite_or_null("revenue")).alias("revenue")


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    return try_divide(dividend, divisor)


def per_thousand(amount: Column | str, units: Column | str) -> Column:
    amount = col(amount) if isinstance(amount, str) else amount
    return safe_divide(amount * 1000, units)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the most frequent non-null value, given rows of distinct values and their counts.

    Ties go to the smallest value.
    """
    return expr(
        f"min_by({value_col}, struct(-{count_col}, {value_col})) FILTER (WHERE {value_col} IS NOT NULL)"
    )
