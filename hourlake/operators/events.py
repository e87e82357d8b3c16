"""Ad event keys and deduplication of event versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from hourlake.fields import HOUR_KEYS
from hourlake.functions.casts import parse_integer
from hourlake.functions.measures import finite_or_null
from hourlake.operators.latest import get_latest_rows

EVENT_KEYS = ["keypart", "timeusec2"]


def is_event() -> Column:
    """Return whether a raw row has a non-empty keypart and a parseable timeusec2; never null."""
    micros = parse_integer("timeusec2", "bigint")
    return expr(f"keypart IS NOT NULL AND keypart <> '' AND {micros} IS NOT NULL")


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Deduplicate typed rows with valid event keys, keeping each event's last loaded row in full.

    Ties are broken by the measures and the hour, so the result does not depend on row order.
    """
    measures = [finite_or_null("revenue"), "click", "viewable", "impressions"]
    return get_latest_rows(
        versions_df, EVENT_KEYS, ["loaded_at", *measures, *HOUR_KEYS, "revenue"]
    )
