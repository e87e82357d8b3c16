"""Commands for reports and models."""

from datetime import date

from pyspark.sql import SparkSession

from hourlake.cli.output import write_or_print
from hourlake.models import outcomes
from hourlake.models.volume import flag_incomplete_hours, forecast_volume
from hourlake.operators.hours import ALL_HOURS, HourRange
from hourlake.queries import get_all_queries
from hourlake.sources.tables import read_source


def list_queries(spark: SparkSession) -> None:
    """List the built-in queries and their descriptions."""
    for name, query_fn in get_all_queries().items():
        print(f"{name:28}{query_fn.__doc__}")


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a built-in audit, report or job on a directory of tables without modifying them."""
    write_or_print(get_all_queries()[name](spark, data), output)


def train(
    spark: SparkSession,
    outcome: str,
    raw: str,
    model: str,
    hours: HourRange = ALL_HOURS,
) -> None:
    """Train a model on a range of hours and save it."""
    raw_df = read_source(spark, raw).filter(hours.condition())
    outcomes.train(raw_df, outcomes.OUTCOMES[outcome], model)


def score(
    spark: SparkSession,
    outcome: str,
    raw: str,
    model: str,
    hours: HourRange = ALL_HOURS,
    output: str | None = None,
) -> None:
    """Predict the outcome of each request in a range of hours with a saved model."""
    raw_df = read_source(spark, raw).filter(hours.condition())
    target = outcomes.OUTCOMES[outcome]
    write_or_print(
        outcomes.predict(raw_df, target, outcomes.load(target, model)), output
    )


def forecast(
    spark: SparkSession,
    raw: str,
    day: date,
    by_slot: bool = False,
    output: str | None = None,
) -> None:
    """Compare a day's hourly volume with a forecast from prior days, and flag incomplete hours."""
    slot_forecast_df = forecast_volume(read_source(spark, raw), day)
    write_or_print(
        (
            slot_forecast_df if by_slot else flag_incomplete_hours(slot_forecast_df)
        ).orderBy("data_hour"),
        output,
    )


COMMANDS = (list_queries, query, train, score, forecast)
