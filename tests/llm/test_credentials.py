"""Tests for secret detection. All credentials are fake.

Strong spans must match a reference regex search. Weak spans require a complementary match nearby.
"""

import random
import re
from hashlib import sha256

import pytest

from hourlake.llm.credentials import find_secrets, secret_scan_query
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows

pytestmark = pytest.mark.usefixtures("built_in_functions_only")

ACCESS = "AKIA" + "MADEUP00" * 2
KEY = "MadeUp0123" * 4
DIGITS = "0123abcd" * 3
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_expected_credentials(text):
    matches = {
        "assign": [m for m in re.finditer(ASSIGNMENT_PATTERN, text) if len(m[2]) >= 6],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (m.start(), f"{kind}:{m.start()}:{m.end()}")
        for kind in matches
        for m in matches[kind]
    ]
    return [*map(len, matches.values())], [
        span for _, span in sorted(spans, key=lambda s: s[0])
    ]


def test_strong_spans_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(6)
    fragments = [
        *" ::=='\"\n😀K",
        "Token",
        "api_key",
        "passwd",
        "AKIA",
        "user",
        "abc",
        ACCESS,
        DIGITS,
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for doc_id in range(500)
    ] + make_edge_case_rows()
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = secret_scan_query(spark, str(tmp_path)).collect()

    expected = [(row[0], *find_expected_credentials(row[1] or "")) for row in rows]
    expected_rows = [
        (doc_id, *counts, sha256(",".join(spans).encode()).hexdigest())
        for doc_id, counts, spans in expected
    ]
    assert_same_rows([row[:5] for row in result], expected_rows)
    spans_by_doc_id = {row.doc_id: row.spans.split(",") for row in result}
    assert all(
        set(strong_spans) <= set(spans_by_doc_id[doc_id])
        for doc_id, _, strong_spans in expected
    )


def test_weak_spans_require_nearby_complementary_match(spark):
    cases = {
        f"{KEY} https://example.com": [],
        "user=ann host=db.example.com": [],
        "token: abc": [],
        f"😀 {ACCESS} {KEY}": [ACCESS, KEY],
        f"{ACCESS}\n\n{KEY}": [ACCESS],
        f"{ACCESS}\n[other]\n{KEY}": [ACCESS],
        ACCESS + " " * 300 + KEY: [ACCESS, KEY],
        ACCESS + " " * 301 + KEY: [ACCESS],
        "host=db.example.com;user=ann;pwd=x!": [
            "host=db.example.com",
            "user=ann",
            "pwd=x!",
        ],
        "login: ann\npassword: abc": ["login: ann", "password: abc"],
        "see db://ann:x1@example.com:5/y": ["db://ann:x1@example.com:5", "ann", ":x1@"],
        f"https://example.com/a {DIGITS}": ["https://example.com", DIGITS],
    }
    rows = (
        find_secrets(documents(spark, list(enumerate(cases))))
        .orderBy("doc_id")
        .collect()
    )
    actual = {
        text: [text[s.start : s.end] for s in row.spans]
        for text, row in zip(cases, rows)
    }
    assert actual == cases
    assert [(s.strong, s.linked) for s in rows[3].spans + rows[4].spans] == [
        (1, 1),
        (0, 1),
        (1, 0),
    ]


def test_reports_all_spans_in_document_with_many_matches(spark):
    (row,) = find_secrets(documents(spark, [(1, "user=ann pwd=x " * 10_000)])).collect()
    assert len(row.spans) == 20_000


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
