"""Test WARC round trips and revisit resolution. All crawl data is synthetic."""

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from hourlake.llm.revisits import NOT_MODIFIED_PROFILE, canonical_url, resolve_revisits
from hourlake.llm.warc import index_warc, with_payloads, write_warc
from tests.compare import assert_same_rows

NAME_VALUE_PAIRS_TYPE = "array<struct<name string, value string>>"
RECORDS_SCHEMA = (
    f"warc_type string, record_id string, url string, date timestamp_ntz, fields {NAME_VALUE_PAIRS_TYPE}, "
    f"status int, headers {NAME_VALUE_PAIRS_TYPE}, payload binary"
)
URL = "http://example.com/a"
DIGEST_HEADER = "WARC-Payload-Digest"


def day(offset):
    return (
        None
        if offset is None
        else datetime(2024, 3, 10, 2, 30) + timedelta(days=offset)
    )


def response(
    record_id, day_offset, etag='"1"', url=URL, status=200, fields=(), headers=()
):
    http_headers = [("ETag", etag), *headers]
    return (
        "response",
        record_id,
        url,
        day(day_offset),
        [*fields],
        status,
        http_headers,
        record_id.encode(),
    )


def revisit(record_id, day_offset, etag='"1"', url=URL, fields=(), headers=()):
    warc_fields = [("WARC-Profile", NOT_MODIFIED_PROFILE), *fields]
    return (
        "revisit",
        record_id,
        url,
        day(day_offset),
        warc_fields,
        304,
        [("etag", etag), *headers],
        b"",
    )


@pytest.fixture
def crawl(spark, tmp_path):
    def write_and_index(records):
        records_df = spark.createDataFrame(records, RECORDS_SCHEMA).coalesce(2)
        assert write_warc(records_df, str(tmp_path / "a crawl")) == len(records)
        return index_warc(spark, str(tmp_path / "a crawl"))

    return write_and_index


def test_records_round_trip(crawl):
    payload_with_markers = b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08" + random.Random(
        0
    ).randbytes(3_000_000)
    records = [
        *[response("r", 0, headers=[("Set-Cookie", "a"), ("set-cookie", "é: b")])] * 2,
        (*response("big", 1.5)[:-1], payload_with_markers),
        revisit("v", 2),
        (None, None, None, None, [], None, None, b"no HTTP here"),
    ]
    assert_same_rows(with_payloads(crawl(records)).drop("error").collect(), records)


@pytest.mark.parametrize("form", ["plain", "by record", "whole"])
def test_reader_recovers_from_corruption_in_third_party_files(spark, tmp_path, form):
    def build_record(body):
        block = b"HTTP/1.0 200 OK\nX-Long: one\n two\n\n" + body
        header_template = b"WARC/1.0\r\nwarc-target-uri: <%s>\r\ncontent-length: %d"
        return (
            header_template % (URL.encode(), len(block))
            + b"\r\n\r\n"
            + block
            + b"\r\n\r\n"
        )

    # Simulate corruption with junk bytes and a truncated final record.
    encode = gzip.compress if form == "by record" else bytes
    junk = b"" if form == "whole" else b"junk"
    content = (
        encode(build_record(b"first"))
        + junk
        + encode(build_record(b"second"))
        + encode(build_record(b"cut"))[:-12]
    )
    (tmp_path / "a.warc").write_bytes(
        gzip.compress(content) if form == "whole" else content
    )
    (tmp_path / "empty.warc").touch()

    rows = with_payloads(index_warc(spark, str(tmp_path))).collect()
    valid_rows = [(row.url, row.headers, row.payload) for row in rows if not row.error]
    unfolded_headers = [("X-Long", "one two")]
    assert_same_rows(
        valid_rows,
        [(URL, unfolded_headers, b"first"), (URL, unfolded_headers, b"second")],
    )
    assert len(rows) - len(valid_rows) == (1 if form == "whole" else 2)


def test_canonicalizes_urls(spark):
    cases = {
        " HTTP://ann@Example.COM.:80?b=2&utm_source=x&a=1#top": "http://example.com/?a=1&b=2",
        "https://example.com:443/A/?": "https://example.com/A/",
        "https://example.com:80/a": "https://example.com:80/a",
        "not a url": "not a url",
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == cases


def test_revisit_outcome_depends_on_validators(crawl):
    last_modified = [("Last-Modified", "Mon, 01 Jan 2024 00:00:00 GMT")]
    responses = [
        response("old", 0),
        response(
            "new", 10, '"2"', headers=last_modified, fields=[(DIGEST_HEADER, "sha1:A")]
        ),
        response("error", 11, status=500),
        response("cut", 12, fields=[("WARC-Truncated", "length")]),
        response("undated", None),
        response("nowhere", 0, url=None),
    ]
    cases = [
        (
            revisit("between", 5, 'W/"1"', url="HTTP://EXAMPLE.com:80/a#b"),
            "resolved",
            b"old",
        ),
        (revisit("after", 20, '"2"'), "resolved", b"new"),
        (revisit("after", 20, '"2"'), "resolved", b"new"),
        (response("as 304", 20, '"2"', status=304), "resolved", b"new"),
        (revisit("by time", 20, None, headers=last_modified), "resolved", b"new"),
        (
            revisit("by id", 20, None, fields=[("WARC-Refers-To", "new")]),
            "resolved",
            b"new",
        ),
        (revisit("stale", 20), "validator_mismatch", None),
        (
            revisit("sum", 20, '"2"', fields=[(DIGEST_HEADER, "sha1:B")]),
            "validator_mismatch",
            None,
        ),
        (revisit("bare", 20, None), "no_validator", None),
        (revisit("tie", 0), "no_earlier_response", None),
        (revisit("no date", None), "no_earlier_response", None),
        (revisit("no url", 20, url=None), "no_earlier_response", None),
    ]
    records_df = crawl(responses + [case[0] for case in cases]).withColumn(
        "original", lit("own")
    )
    result_df = with_payloads(resolve_revisits(records_df)).select(
        "record_id", "outcome", "payload"
    )
    assert_same_rows(
        result_df.collect(), [(record[1], *expected) for record, *expected in cases]
    )


def test_resolved_revisit_becomes_response_with_allowed_headers_updated(
    spark, crawl, tmp_path
):
    original_headers = [
        ("Content-Length", "1"),
        ("Vary", "a"),
        ("Vary", "b"),
        ("X-Hop", "kept"),
    ]
    revisit_headers = [
        ("content-length", "0"),
        ("VARY", "c"),
        ("Connection", "close, X-Hop"),
        ("X-Hop", ""),
    ]
    records_df = crawl(
        [
            response("r", 0, headers=original_headers),
            revisit("v", 1, headers=revisit_headers),
        ]
    )
    write_warc(with_payloads(resolve_revisits(records_df)), str(tmp_path / "whole"))
    merged_headers = [
        ("Content-Length", "1"),
        ("X-Hop", "kept"),
        ("etag", '"1"'),
        ("VARY", "c"),
    ]
    actual = (
        with_payloads(index_warc(spark, str(tmp_path / "whole")))
        .drop("error")
        .collect()
    )
    assert_same_rows(
        actual, [("response", "v", URL, day(1), [], 200, merged_headers, b"r")]
    )


def test_as_of_join_matches_brute_force_with_skewed_urls(spark, crawl):
    rng = random.Random(7)
    urls = [URL] * 8 + [f"{URL}{n}" for n in range(4)]
    responses = [
        response(f"r{n}", rng.randrange(300), url=rng.choice(urls)) for n in range(40)
    ]
    revisits = [
        revisit(f"v{n}", rng.randrange(300), url=rng.choice(urls)) for n in range(2000)
    ]

    def find_latest_response_id(url, revisit_date):
        earlier_responses = [
            (r[3], r[1]) for r in responses if r[2] == url and r[3] < revisit_date
        ]
        return max(earlier_responses, default=(None, None))[1]

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result_df = resolve_revisits(crawl(responses + revisits)).select(
            "record_id", "original_id"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(
        result_df.collect(),
        [(v[1], find_latest_response_id(v[2], v[3])) for v in revisits],
    )


def test_empty_crawl_has_no_revisits(crawl):
    assert with_payloads(resolve_revisits(crawl([]))).isEmpty()
