"""Test casting of dirty input to lake types. All malformed values are synthetic."""

import json
import random
import re
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from hourlake.fields import FieldKind
from hourlake.functions.casts import is_parseable, cast_to_lake_type
from hourlake.functions.text import row_digest
from tests.rows import frame

CASES = {
    FieldKind.INT: {
        "0": 0,
        " 7 ": 7,
        "+007": 7,
        "12.": 12,
        "12.7 ": 12,
        "-3.9": -3,
        "-0.5": 0,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 50 + "1": 1,
        **dict.fromkeys(["2147483648", "", " ", "-", ".5", "1e3", "1.2.3", "1 2"]),
        **dict.fromkeys(["\t7", "7\n", "٧"]),
    },
    FieldKind.BIGINT: {
        "9007199254740993": 2**53 + 1,
        "9223372036854775807.5": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(["9223372036854775808", "7L", "0x10", "1,000"]),
    },
    FieldKind.DOUBLE: {
        " 0.25 ": 0.25,
        ".5": 0.5,
        "5.": 5.0,
        "-1E-3": -0.001,
        "NaN": float("nan"),
        "Infinity": float("inf"),
        "-Infinity": float("-inf"),
        **dict.fromkeys(["", ".", "0,5", "$1", "1f", "1d", "1e", "0x1p3"]),
    },
    FieldKind.LIST: {
        "[]": [],
        '[""]': [""],
        '["","a","","a",""]': ["", "a", "", "a", ""],
        '[",",",,"]': [",", ",,"],
        '[ "a" ,\n "\\u00e9\\"" ]': ["a", 'é"'],
        '[7,true,null,{"x": 1},[2, 3]]': ["7", "true", None, '{"x":1}', "[2,3]"],
        '["a"] and more': ["a"],
        '["a"],["b"]': ["a"],
        **dict.fromkeys(["", " ", "null", '"a"', "7", '{"a":1}']),
        **dict.fromkeys(['["a"', '["a",]', "['a']", "[NaN]"]),
    },
    FieldKind.MAP: {
        "{}": {},
        '{"k":["a",1,null],"K":[],"n":null}': {
            "k": ["a", "1", None],
            "K": [],
            "n": None,
        },
        '{"k":["a"],"z":[],"k":["b"]}': {"k": ["b"], "z": []},
        '{"k":["a"],"k":null}': {"k": None},
        '{"k":[]} and more': {"k": []},
        **dict.fromkeys(["", "null", "[]", '[{"k":[]}]', '{"k":["a"]', '{"k":"a"}']),
        **dict.fromkeys(['{"a":[],"b":7}', '{"b":{},"a":[]}', '{"a":[],"b":""}']),
    },
}


def evaluate(spark, values, source_type, *expressions):
    schema = StructType([StructField("value", source_type)])
    return (
        frame(spark, [{"value": v} for v in values], schema)
        .selectExpr(*expressions)
        .collect()
    )


def typed(spark, values, kind, source_type=StringType()):
    return [
        row[0]
        for row in evaluate(
            spark, values, source_type, cast_to_lake_type("value", source_type, kind)
        )
    ]


def as_text(value):
    return json.dumps(value, sort_keys=True)


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("kind", CASES)
def test_casts_strings_to_expected_values(spark, either_ansi_mode, kind):
    cases = CASES[kind] | {None: None}
    results = dict(zip(cases, map(as_text, typed(spark, cases, kind))))
    assert results == {text: as_text(value) for text, value in cases.items()}


@pytest.mark.parametrize("kind", CASES)
def test_is_parseable_matches_non_null_cast_results(spark, kind):
    results = evaluate(spark, CASES[kind], StringType(), is_parseable("value", kind))
    assert [row[0] for row in results] == [
        value is not None for value in CASES[kind].values()
    ]


def test_map_cast_deduplicates_keys(spark):
    size_expr = f"size({cast_to_lake_type('value', StringType(), FieldKind.MAP)})"
    assert (
        evaluate(spark, ['{"k":["a"],"z":[],"k":["b"]}'], StringType(), size_expr)[0][0]
        == 2
    )


def test_large_arrays_are_not_truncated(spark):
    elements = [f"segment {n}" for n in range(100_000)]
    json_strings = [
        json.dumps(elements, separators=(",", ":")),
        json.dumps(elements, indent=1),
    ]
    assert typed(spark, json_strings, FieldKind.LIST) == [elements, elements]


def test_decimal_casts_are_exact_or_null_on_overflow(spark, either_ansi_mode):
    decimals = [Decimal(2**53 + 1), Decimal(2**63), Decimal(-5)]
    source_type = DecimalType(38, 0)
    assert typed(spark, decimals, FieldKind.BIGINT, source_type) == [
        2**53 + 1,
        None,
        -5,
    ]
    assert typed(spark, decimals, FieldKind.INT, source_type) == [None, None, -5]


def test_timestamps_cast_to_utc_strings_even_in_dst_gap(spark):
    naive_timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    expected = ["2024-03-10-02:30:00", "1969-12-31-23:59:59"]
    assert (
        typed(spark, naive_timestamps, FieldKind.TEXT, TimestampNTZType()) == expected
    )
    utc_timestamps = [ts.replace(tzinfo=timezone.utc) for ts in naive_timestamps]
    assert typed(spark, utc_timestamps, FieldKind.TEXT, TimestampType()) == expected


def test_row_digest_avoids_concatenation_collisions(spark):
    pairs = [
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        ("null", "ab"),
    ]
    pairs += [
        (None, None),
        ("", ""),
        ("a\0", "b"),
        ("a", "\0b"),
        ("a\xff", ""),
        ("\xfe", "ab"),
    ]
    schema = StructType.fromDDL("x string, y string")
    df = frame(spark, [dict(zip("xy", pair)) for pair in pairs * 2], schema)
    assert df.select(row_digest(["x", "y"])).distinct().count() == len(pairs)


def read_whole_number(text):
    match = re.fullmatch(r" *([+-]?[0-9]+)(\.[0-9]*)? *", text)
    return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None


def parse_json(text):
    try:
        return json.JSONDecoder().raw_decode(text.lstrip(" \t\n"))[0]
    except ValueError:
        return None


def as_list(value):
    if not isinstance(value, list):
        return None
    json_options = {"separators": (",", ":"), "ensure_ascii": False}
    return [
        e if e is None or isinstance(e, str) else json.dumps(e, **json_options)
        for e in value
    ]


def as_map(value):
    if isinstance(value, dict) and all(
        v is None or isinstance(v, list) for v in value.values()
    ):
        return {key: as_list(elements) for key, elements in value.items()}
    return None


@pytest.mark.parametrize(
    "kind, originals, read",
    [
        (FieldKind.INT, ["1", " -12.50 ", "2147483647"], read_whole_number),
        (
            FieldKind.LIST,
            ['["a","é",""]', '["a"]', '[ "b",null]'],
            lambda t: as_list(parse_json(t)),
        ),
        (
            FieldKind.MAP,
            ['{"k":["a"],"ka":[],"n":null}'],
            lambda t: as_map(parse_json(t)),
        ),
    ],
)
def test_casts_match_python_reference_on_fuzzed_input(spark, kind, originals, read):
    rng = random.Random(1)

    def mutate(text):
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            token = rng.choice(["", "", '","', *'[]{}",:\\ \t\n+-.a7é\U0001f600'])
            text = text[:position] + token + text[position + rng.randint(0, 1) :]
        return text

    inputs = sorted({mutate(rng.choice(originals)) for _ in range(6_000)})
    assert dict(zip(inputs, typed(spark, inputs, kind))) == {
        text: read(text) for text in inputs
    }
