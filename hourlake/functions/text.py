"""String column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, lower, nullif, trim, when


def is_present(col_name: str) -> Column:
    """Return a predicate matching IDs that are neither null nor empty."""
    return col(col_name) != ""


def null_if_empty(col_name: str) -> Column:
    """Replace empty strings with null so that ID counts exclude both."""
    return when(is_present(col_name), col(col_name))


def is_true(col_name: str) -> Column:
    """Check whether a string flag is 'true', ignoring case and surrounding spaces."""
    return col(col_name).rlike(r"(?i)^ *true *\z")


def tidy(text: Column | str) -> Column:
    """Trim and lowercase a string, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def map_items(col_name: str) -> str:
    """Build SQL for a parsed targeting map's distinct 'key=value' strings; null for a null map."""
    return (
        f"array_distinct(array_compact(flatten(transform(map_entries({col_name}), entry -> "
        "transform(coalesce(entry.value, array()), value -> entry.key || '=' || value)))))"
    )


def row_digest(col_names: Iterable[str]) -> Column:
    """Hash the columns with SHA-256 to compare wide rows while shuffling only 32 bytes per row.

    Bytes 0xFF and 0xFE never occur in valid UTF-8. They serve as the delimiter and null sentinel
    respectively, so different rows never produce the same hash input.
    """
    values = ", ".join(
        f"coalesce(string(`{name}`), string(X'FE'))" for name in col_names
    )
    return expr(f"unhex(sha2(concat_ws(string(X'FF'), {values}), 256))")
