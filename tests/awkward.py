"""Small random tables dense in edge cases: ties, nulls, malformed and boundary values, duplicates.

All values, including the malformed JSON and the user and account ids, are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from hourlake.fields import FIELDS, FieldKind
from hourlake.operators.hours import Hour
from tests.rows import (
    DAY,
    OLD_FIELDS,
    change,
    get_partition_values,
    load,
    make_running_load,
    get_hour_start,
)

_DUE_HOUR = Hour(DAY, 22)
# 02:00 on 2024-03-10 falls in the DST gap of the test session's time zone.
HOURS = [
    _DUE_HOUR,
    Hour(date(1969, 12, 31), 23),
    Hour(date(2024, 3, 10), 2),
    Hour(date(2024, 4, 7), 23),
    *(Hour(DAY, hour) for hour in (0, 2, 10, 19, 20, 21, 23)),
    *(Hour(date(2024, 4, 9), hour) for hour in (0, 5)),
]

_RUNS = ["run_1", "run_2", "Run_1", "007", "a/b=c%20 é", ""]
_STATUSES = [None, "Started", "Running", "Done", "Done", "done", ""]
_TIMESTAMPS = [None, datetime(2024, 3, 10, 2, 30), datetime(2024, 4, 8, 22, 0, 0, 250)]
_TIMESTAMPS += [datetime(2024, 4, 9, 3), datetime(2024, 4, 10, 6)]

_STRING_VALUES = [
    None,
    "",
    " ",
    "a",
    "A",
    " a ",
    "b",
    "é",
    "～",
    "\U0001f600",
    "null",
    'x"\\y',
]
_INTEGER_STRINGS = [
    None,
    "",
    "0",
    "0",
    "1",
    "1",
    "1",
    " 1 ",
    "+01",
    "2.9",
    "-3",
    "1e3",
    ".5",
    "junk",
]
_INTEGER_BOUNDARIES = [
    "2147483647",
    "2147483648",
    "9223372036854775807",
    "-9223372036854775808",
]
_FLOAT_STRINGS = [
    None,
    "",
    "0",
    "0.25",
    "0.5",
    " 1.5 ",
    "-2",
    "125e-3",
    "NaN",
    "Infinity",
    "0,5",
    "$1",
]
_JSON_EDGE_CASES = [None, "", "null", '["a"', '"a"', "7", '{"a":"b"}', "[]", "{}"]
_LIST_ELEMENTS = [
    None,
    "",
    "a",
    "A",
    " a ",
    "control",
    "0",
    "1",
    "1.50",
    "2.",
    "é\n",
    '","',
    7,
    True,
]
_MAP_KEYS = [
    "topic",
    "Topic",
    "kw",
    "lazy",
    "refresh",
    "abgroup",
    "",
    "a=b",
    "\U0001f600",
]
_OFFSETS_MICROS = [
    0,
    1,
    1_800_000_000,
    1_800_000_001,
    3_599_999_999,
    3_600_000_000,
    -1,
    -7_200_000_000,
]
_LOAD_DELAYS = [timedelta(hours=hours) for hours in (0, 1, 4, 30)] + [
    timedelta(0, 4 * 3600, 1)
]


def make_edge_case_tables(seed=0):
    """Return rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    ad_log = [_make_request(rng, rng.choice(HOURS[:-1])) for _ in range(260)]
    ad_log += [_make_redelivery(rng, row) for row in rng.choices(ad_log, k=50)] + [
        ad_log[0]
    ] * 15
    for n in range(45):
        burst_fields = {
            "userid": "busy",
            "keypart": f"k{n}",
            "timeusec2": str((n // 2 - 9) * 5_000_000),
        }
        ad_log.append(_make_request(rng, HOURS[5]) | burst_fields)
    rng.shuffle(ad_log)

    job_log = [_load(rng, log_id) for log_id in range(-5, 50)] + [
        load(50, _DUE_HOUR),
        make_running_load(51, HOURS[3], "stopped_1"),
        make_running_load(52, HOURS[3], "stopped_2"),
        load(53, HOURS[3]),
    ]
    changes = [
        change(version, _load(rng, log_id))
        for log_id in range(30, 60)
        for version in rng.sample([1, 2, 3, 4, 2**31 - 1], rng.randint(0, 4))
    ]
    changes += rng.sample(changes, 10)
    rng.shuffle(changes)
    return {
        "ad_log": ad_log,
        "ad_stage": [_make_staged_row(rng, row) for row in rng.choices(ad_log, k=300)],
        "ad_stage_old": [
            _make_old_schema_row(rng, row) for row in rng.choices(ad_log, k=60)
        ],
        "ad_lake": [_make_lake_row(rng, row) for row in rng.choices(ad_log, k=25)],
        "job_log": job_log,
        "job_log_changes": changes,
    }


def _make_lake_row(rng, row):
    copied_columns = (
        "data_date",
        "data_hour",
        "keypart",
        "userid",
        "publisherprovidedid",
        "postalcode",
    )
    entries = [None, (None, ["a"]), ("k", ["a"]), ("k", None), ("K", [])]
    return {name: row[name] for name in copied_columns} | {
        "ctmap": rng.choice([None, rng.choices(entries, k=rng.randrange(6))]),
        "revenue": rng.choice([None, 0.25, float("nan")]),
        "audiencesegmentids": rng.choice([None, ["1", None]]),
    }


def _make_request(rng, hour):
    row = get_partition_values(hour) | {
        field.name: _make_field_text(rng, field.kind) for field in FIELDS
    }
    event_time = get_hour_start(hour) + timedelta(
        microseconds=rng.choice(_OFFSETS_MICROS)
    )
    return row | {
        "time": rng.choice(
            [event_time] * 20 + [None, datetime(1900, 1, 1), datetime(2200, 1, 1)]
        ),
        "loaded_at": get_hour_start(hour) + rng.choice(_LOAD_DELAYS),
        "isfilledrequest": rng.choice([None, "true", " TRUE ", "false", "true\t"]),
        "sellerreserveprice": rng.choice(_FLOAT_STRINGS),
        "userid": rng.choice([None, "", *map(str, range(40))]),
        "publisherprovidedid": rng.choice([None, ""] * 120 + list(map(str, range(40)))),
        "sess": rng.choice([None, "", *map(str, range(90))]),
    }


def _make_field_text(rng, kind):
    if kind in (FieldKind.BIGINT, FieldKind.INT):
        return rng.choice(_INTEGER_STRINGS * 2 + _INTEGER_BOUNDARIES)
    if kind is FieldKind.DOUBLE:
        return rng.choice(_FLOAT_STRINGS)
    if kind is FieldKind.TEXT:
        return rng.choice(_STRING_VALUES)
    if rng.random() < 0.3:
        return rng.choice(_JSON_EDGE_CASES)
    if kind is FieldKind.LIST:
        return _make_json_list(rng)
    keys = rng.choices(_MAP_KEYS, k=rng.randint(0, 4))
    entries = [
        f"{json.dumps(key)}:{rng.choice(['null', _make_json_list(rng), _make_json_list(rng)])}"
        for key in keys
    ]
    entries += rng.sample(
        ['"pos":["top"]', '"page":["home"]', '"consent":["yes","yes"]'], 2
    )
    return "{" + ",".join(entries) + "}"


def _make_json_list(rng):
    elements = rng.choices(_LIST_ELEMENTS, k=rng.randint(0, 3))
    format_options = rng.choice(
        [{"separators": (",", ":"), "ensure_ascii": False}, {"indent": 1}]
    )
    return json.dumps(elements, **format_options)


def _make_redelivery(rng, row):
    overrides = rng.choice(
        [
            {},
            {"revenue": rng.choice(_FLOAT_STRINGS)},
            {"click": rng.choice(_INTEGER_STRINGS)},
        ]
    )
    load_metadata = {"loaded_at": row["loaded_at"] + rng.choice(_LOAD_DELAYS)}
    return (
        row
        | overrides
        | load_metadata
        | rng.choice([{}, get_partition_values(rng.choice(HOURS[:-1]))])
    )


def _make_staged_row(rng, row):
    formatted_time = row["time"] and row["time"].strftime("%Y-%m-%d-%H:%M:%S")
    overrides = rng.choice([{}] * 9 + [{"revenue": rng.choice(_FLOAT_STRINGS)}])
    return row | overrides | {"time": formatted_time, "job_run_id": rng.choice(_RUNS)}


def _make_old_schema_row(rng, row):
    integer_values = [None, *map(Decimal, [0, 1, -3, *_INTEGER_BOUNDARIES, 10**30])]
    fractional_values = [None, Decimal("0.000002522"), Decimal("-123456789.123456789")]
    values_by_kind = {
        FieldKind.BIGINT: integer_values,
        FieldKind.INT: integer_values,
        FieldKind.DOUBLE: fractional_values,
    }
    decimal_fields = {
        f.name: rng.choice(values_by_kind[f.kind])
        for f in OLD_FIELDS
        if f.kind in values_by_kind
    }
    return _make_staged_row(rng, row) | decimal_fields


def _load(rng, log_id):
    hour = rng.choice(HOURS[1:])
    row_count = rng.choice([None, -1, 10, 11, 11, 500, 2**40])
    if rng.random() < 0.25:
        return load(
            log_id,
            hour,
            row_count,
            rng.choice(_STATUSES),
            completed=rng.choice(_TIMESTAMPS[:2]),
        )
    processing_fields = (
        rng.choice(_STATUSES),
        rng.choice([None, *_RUNS]),
        *rng.choices(_TIMESTAMPS, k=2),
    )
    return load(log_id, hour, row_count, *processing_fields)
