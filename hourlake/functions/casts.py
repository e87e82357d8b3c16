"""Parse raw strings into numbers, arrays and maps. Malformed values become null.

These casts never fail a job, and results do not depend on ``spark.sql.ansi.enabled``. The functions
take and return SQL expression strings, because a 100-column projection is several times faster to
build from strings than from Column objects.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from hourlake.fields import LAKE_TYPES, FieldKind

_INTEGER_PATTERN = r"^ *[+-]?[0-9]++(?:\.[0-9]*+)? *\z"
_DOUBLE_PATTERN = r"^ *(?:[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|Infinity)|NaN) *\z"
# A compact JSON array of strings without escapes, such as ["a","b"].
_SIMPLE_ARRAY_PATTERN = r'^\["[^"\\\x00-\x1f]*+(?:","[^"\\\x00-\x1f]*+)*+"\]\z'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_integer(expr: str, sql_type: str) -> str:
    """Parse a signed integer, truncating any fractional part. Overflow yields null.

    Most counters are 0 or 1, so those skip the regex. For other values, the regex also avoids
    the expensive exception that ``try_cast`` throws internally for each malformed value.
    """
    return (
        f"CASE WHEN {expr} = '0' THEN 0 WHEN {expr} = '1' THEN 1 "
        f"WHEN {expr} RLIKE r'{_INTEGER_PATTERN}' "
        f"THEN try_cast(substring_index({expr}, '.', 1) AS {sql_type}) END"
    )


def parse_double(expr: str) -> str:
    """Parse decimal or scientific notation, NaN or Infinity. A plain cast also accepts '1f'."""
    return f"CASE WHEN {expr} RLIKE r'{_DOUBLE_PATTERN}' THEN try_cast({expr} AS double) END"


def parse_string_array(expr: str) -> str:
    """A JSON array as ``array<string>``.

    Nearly all lists in the log are plain or empty, and splitting those takes about half the
    time of starting a JSON parser for each. The separator is shortened to one character first,
    which Java splits at without compiling a pattern.
    """
    elements = f"""replace(substr({expr}, 3, length({expr}) - 4), '","', '"')"""
    return (
        f"""CASE WHEN {expr} RLIKE r'{_SIMPLE_ARRAY_PATTERN}' THEN split({elements}, '"') """
        f"WHEN {expr} = '[]' THEN array() ELSE {_from_json(expr, FieldKind.LIST)} END"
    )


def parse_array_map(expr: str) -> str:
    """A JSON object of arrays as ``map<string,array<string>>``; of a repeated key the last wins.

    ``from_json`` alone keeps both entries of a repeated key. Wrapping the map in a one-element
    array gives it a name, so that the text is parsed once.
    """
    deduplicated_entries = (
        "filter(map_entries(parsed), (entry, place) -> "
        "NOT array_contains(slice(map_keys(parsed), place + 2, size(parsed)), entry.key))"
    )
    return (
        f"transform(array({_from_json(expr, FieldKind.MAP)}), parsed -> "
        "if(size(array_distinct(map_keys(parsed))) < size(parsed), "
        f"map_from_entries({deduplicated_entries}), parsed))[0]"
    )


def format_timestamp(timestamp: str) -> str:
    """Format a ``timestamp_ntz`` like 2024-04-08-20:05:09, truncating fractional seconds.

    ``date_format`` is avoided because it converts through the session time zone and shifts
    timestamps that fall in a daylight-saving gap.
    """
    return f"replace(substring_index(CAST({timestamp} AS string), '.', 1), ' ', '-')"


def cast_to_lake_type(expr: str, source_type: DataType, kind: FieldKind) -> str:
    """Cast a string, decimal or already typed expression to the lake type for ``kind``."""
    if isinstance(source_type, StringType):
        return _parse_text(expr, kind)
    if isinstance(source_type, TimestampNTZType):
        return format_timestamp(expr)
    if isinstance(source_type, TimestampType):
        since_epoch = f"unix_micros({expr}) * INTERVAL 1 MICROSECOND"
        return format_timestamp(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + {since_epoch}")
    if kind is FieldKind.TEXT and isinstance(source_type, (ArrayType, MapType)):
        return f"to_json({expr})"
    return f"try_cast({expr} AS {LAKE_TYPES[kind].simpleString()})"


def is_parseable(expr: str, kind: FieldKind) -> str:
    """Check whether a non-null string parses as ``kind``, more cheaply than building the value."""
    if kind is FieldKind.LIST:
        is_simple_array = f"{expr} RLIKE r'{_SIMPLE_ARRAY_PATTERN}' OR {expr} = '[]'"
        return f"({is_simple_array} OR {_from_json(expr, kind)} IS NOT NULL)"
    if kind is FieldKind.MAP:
        return f"({_from_json(expr, kind)} IS NOT NULL)"
    return f"({_parse_text(expr, kind)} IS NOT NULL)"


def _parse_text(expr: str, kind: FieldKind) -> str:
    match kind:
        case FieldKind.BIGINT | FieldKind.INT:
            return parse_integer(expr, kind.value)
        case FieldKind.DOUBLE:
            return parse_double(expr)
        case FieldKind.LIST:
            return parse_string_array(expr)
        case FieldKind.MAP:
            return parse_array_map(expr)
    return expr


def _from_json(expr: str, kind: FieldKind) -> str:
    return f"from_json({expr}, '{LAKE_TYPES[kind].simpleString()}', {_STRICT_JSON_OPTIONS})"
