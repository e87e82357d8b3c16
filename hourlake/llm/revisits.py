"""Resolve a crawl's "not modified" revisit records to the full responses they refer to.

When a server returns 304, the crawler stores the headers but no payload. An as-of join finds the
payload in the latest earlier full response for the same canonical URL. The match is accepted only
if the validators of the two records agree, and the headers are then updated as in an HTTP cache
(RFC 9111, section 3.2). The join is a running maximum over range-partitioned records, so it handles
skew even when one URL accounts for most of a crawl. Records follow the ``hourlake.llm.warc``
schema; payloads are never read or modified.

Edge cases: every revisit produces an output row, including duplicates. A revisit without a URL or
date has no earlier response, and a response with the same timestamp does not count as earlier.
Among responses with the same date, the one with the greatest record id is treated as the latest.
Other columns and record types are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from hourlake.llm.skew import with_preceding_max
from hourlake.llm.warc import get_header, build_header_list
from hourlake.scratch import materialize

NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"

# A 304 must not update these headers, since they are hop-by-hop or describe the stored payload.
_PRESERVED_HEADERS = [
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]
_URL = r"^(?:([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER = r"(?i)^(?:(?:utm_\w+|fbclid|gclid)(?:=|$)|$)"


def canonical_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal.

    Lowercases the scheme and host, replaces an empty path with ``/`` and sorts query parameters.
    Drops user info, the default port, the host's trailing dot, tracking parameters and fragment.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL, group) for group in range(1, 5)
    )
    origin = lower(concat(nullif(scheme, lit("")), lit("://"), host))
    origin = regexp_replace(origin, r"^(?:(http://.*):80|(https://.*):443)$", "$1$2")
    origin = regexp_replace(origin, r"\.(:\d+)?$", "$1")
    parameters = F.filter(
        split(query, "&"), lambda param: ~param.rlike(_TRACKING_PARAMETER)
    )
    query = concat(lit("?"), nullif(array_join(sort_array(parameters), "&"), lit("")))
    path = when(path == "", "/").otherwise(path)
    return when(trim(url) != "", concat_ws("", origin, path, query))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, with its resolution ``outcome``.

    The outcome is ``resolved``, ``no_earlier_response``, ``validator_mismatch`` (the ETag,
    Last-Modified, payload digest or referenced record differs) or ``no_validator`` (the records
    have no validator in common). A resolved row is a response record with the revisit's id, URL and
    date, the merged headers and the original's ``place``. Unresolved revisits are returned as is,
    with a null ``place``. ``original_id`` and ``original_date`` identify the matched response.
    """
    # Revisits sort before responses with the same date, so they match only earlier responses.
    order = ["date", "is_response", "record_id"]
    captures = materialize(_select_captures(records), "captures")
    joined = with_preceding_max(
        captures, "original", "response", order, group=["canonical_url"]
    )
    revisits = joined.filter("NOT is_response").withColumn(
        "checks", _validator_checks()
    )
    outcome = (
        when(isnull("original"), "no_earlier_response")
        .when(size("checks") == 0, "no_validator")
        .when(array_contains("checks", False), "validator_mismatch")
        .otherwise("resolved")
    )

    def override_if_resolved(name: str, value: Column) -> Column:
        resolved = when(col("outcome") == "resolved", value)
        return resolved.otherwise(col("revisit")[name]).alias(name)

    payload_field_names = (
        "Content-Type",
        "WARC-Payload-Digest",
        "WARC-Identified-Payload-Type",
    )
    payload_fields = build_header_list(
        {name: get_header("original.fields", name) for name in payload_field_names}
    )
    return revisits.withColumn("outcome", outcome).select(
        override_if_resolved("warc_type", lit("response")),
        "record_id",
        "revisit.url",
        "date",
        override_if_resolved("fields", payload_fields),
        override_if_resolved("status", col("original.status")),
        override_if_resolved(
            "headers", _merge_headers(col("original.headers"), col("revisit.headers"))
        ),
        when(col("outcome") == "resolved", col("original.place")).alias("place"),
        "canonical_url",
        "outcome",
        col("original.record_id").alias("original_id"),
        col("original.date").alias("original_date"),
    )


def _select_captures(records: DataFrame) -> DataFrame:
    """Select full responses and revisits. Some crawlers store revisits as 304 responses."""
    warc_type = lower("warc_type")
    status = col("status")
    has_profile = get_header("fields", "WARC-Profile").rlike("/server-not-modified>?$")
    is_revisit = (warc_type == "revisit") & has_profile | (warc_type == "response") & (
        status == 304
    )
    is_complete = isnull(get_header("fields", "WARC-Truncated"))
    has_date_and_url = isnotnull("date") & (trim("url") != "")
    is_response = (
        (warc_type == "response")
        & status.isin(200, 203)
        & is_complete
        & has_date_and_url
    )
    return records.filter(is_revisit | is_response).select(
        canonical_url(col("url")).alias("canonical_url"),
        "date",
        is_response.eqNullSafe(True).alias("is_response"),
        "record_id",
        when(
            is_revisit, struct("warc_type", "url", "fields", "status", "headers")
        ).alias("revisit"),
        when(
            is_response,
            struct("date", "record_id", "place", "fields", "status", "headers"),
        ).alias("response"),
    )


def _validator_checks() -> Column:
    """Return a match flag for each validator present in both records. ETags use weak comparison."""

    def header_matches(headers_col: str, name: str) -> Column:
        original, revisit = (
            get_header(f"{side}.{headers_col}", name)
            for side in ("original", "revisit")
        )
        return regexp_replace(original, "^W/", "") == regexp_replace(revisit, "^W/", "")

    refers_to_date = get_header("revisit.fields", "WARC-Refers-To-Date").try_cast(
        "timestamp_ntz"
    )
    checks = array(
        # HTTP ignores Last-Modified when ETags are available.
        coalesce(
            header_matches("headers", "ETag"),
            header_matches("headers", "Last-Modified"),
        ),
        header_matches("fields", "WARC-Payload-Digest"),
        get_header("revisit.fields", "WARC-Refers-To") == col("original.record_id"),
        refers_to_date == col("original.date"),
    )
    return array_compact(checks)


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return the stored headers the 304 does not replace, followed by its permitted updates."""
    hop_by_hop = split(
        lower(coalesce(get_header(revisit_headers, "Connection"), lit(""))), r"\s*,\s*"
    )
    excluded_names = concat(lit(_PRESERVED_HEADERS), hop_by_hop)
    revisit_names = transform(
        coalesce(revisit_headers, array()), lambda header: lower(header["name"])
    )

    def apply_updates(updated_names: Column) -> Column:
        def is_updated(header: Column) -> Column:
            return array_contains(updated_names, lower(header["name"]))

        return concat(
            F.filter(
                coalesce(stored_headers, array()), lambda header: ~is_updated(header)
            ),
            F.filter(coalesce(revisit_headers, array()), is_updated),
        )

    # Wrap the names in a one-element array so they are evaluated once instead of once per header.
    return transform(array(array_except(revisit_names, excluded_names)), apply_updates)[
        0
    ]
