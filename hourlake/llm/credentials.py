"""Detect secrets in text and link the parts of a credential, using only built-in functions.

A credential has up to three parts: an identifier, a secret and the endpoint they grant access to.
*Strong* candidates are always reported. Weak candidates are prone to false positives, so they are
reported only if a complementary part lies within ``max_distance`` code points in the same *scope*
(a paragraph or a section of a configuration file):

- a weak secret needs an identifier, and a weak identifier needs a secret;
- an endpoint needs a strong secret, or both a secret and an identifier.

Parts are paired by a range join on bins of ``max_distance`` code points, so run time stays linear
in text length even when candidates are dense. Only offsets are shuffled or stored, never a secret.

Edge cases: null and empty texts have no spans. Every input row produces one output row, including
duplicates and null ids. Spans of different kinds may overlap; spans of the same kind never do.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count_if,
    expr,
    flatten,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from hourlake.llm.documents import DOC_ID, TEXT, read_documents
from hourlake.scratch import materialize

PROXIMITY_CHARS = 300

_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_ACCESS_KEY_ID = r"AKIA[A-Z0-9]{16,}"
_HEX = r"[0-9a-f]{24,}"
_SECRET_KEY = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
_PASSWORD = rf"""(?i)\b(?:pwd|pass|passphrase|\w{{0,20}}secret_(?:access_)?key){_ASSIGNMENT_OPERATOR}[^\s"';,]+"""
_URL_PASSWORD = r":(?<=://[^\s/:@]{1,64}:)[^\s/@]{1,256}@"
_ACCOUNT = rf"(?i)\b(?:user(?:_?name|_?id)?|uid|login|(?:client|account)_?(?:id|name)){_ASSIGNMENT_OPERATOR}[\w@.-]+"
_URL_ACCOUNT = r"(?<=://)[^\s/:@]{1,64}(?=:[^\s/@]{1,256}@)"
_URL = r"\b[A-Za-z][A-Za-z0-9+]{1,15}://(?:[^\s/@]{1,321}@)?[\w.-]*\w(?::\d+)?"
_HOST = rf"(?i:\b(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}[\w.-]*\w(?::\d+)?(?![\w:]))"
_SCOPE_BREAK = r"\n[\x20\t\r]*\n|\n\[[^\]\n]{1,80}\]"


class _Detector(NamedTuple):
    name: str
    role: str
    pattern: str
    strong: bool = False
    # Validation regex: a match is valid only if it contains this pattern.
    check: str = ""


_LONG_VALUE = rf"^\w+{_ASSIGNMENT_OPERATOR}[A-Za-z0-9+/_.=-]{{6}}"
# Detector order breaks ties between spans with the same start offset.
_DETECTORS = (
    _Detector("assign", "secret", _SECRET_ASSIGNMENT, strong=True, check=_LONG_VALUE),
    _Detector("access", "identifier", _ACCESS_KEY_ID, strong=True),
    _Detector("hex", "secret", _HEX, strong=True),
    _Detector(
        "short_assign", "secret", _SECRET_ASSIGNMENT, check=f"^(?!{_LONG_VALUE})"
    ),
    _Detector("key", "secret", _SECRET_KEY, check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"),
    _Detector("password", "secret", _PASSWORD),
    _Detector("url_password", "secret", _URL_PASSWORD),
    _Detector("account", "identifier", _ACCOUNT),
    _Detector("url_account", "identifier", _URL_ACCOUNT),
    _Detector("endpoint", "endpoint", f"{_URL}|{_HOST}"),
    _Detector("break", "break", _SCOPE_BREAK),
)


def find_secrets(docs: DataFrame, max_distance: int = PROXIMITY_CHARS) -> DataFrame:
    """Return each document's ``doc_id`` and credential ``spans``, ordered by start and then kind.

    A span has ``kind``, ``start`` and ``end`` (0-based code points, end exclusive), ``strong``, and
    ``linked``: whether a part with a different role lies within ``max_distance``.
    """
    matches = materialize(_find_matches(docs), "candidates")
    parts = materialize(_locate_valid_matches(matches), "parts")
    findings = parts.join(
        _find_nearby_roles(parts, max_distance), ["row", "rank", "start"], "left"
    ).filter(
        """strong OR CASE role
            WHEN 'secret' THEN identifier_near
            WHEN 'identifier' THEN secret_near
            ELSE strong_secret_near OR secret_near AND identifier_near END"""
    )
    span_sql = (
        "struct(start, rank, kind, end, strong, secret_near IS NOT NULL AS linked)"
    )
    spans = findings.groupBy("row").agg(
        expr(f"sort_array(collect_list({span_sql})) AS spans")
    )
    doc_rows = matches.filter("coalesce(place, 0) = 0").select("row", "doc_id")
    return doc_rows.join(spans, "row", "left").selectExpr(
        "doc_id",
        """transform(coalesce(spans, array()), s -> named_struct('kind', s.kind, 'start', s.start,
            'end', s.end, 'strong', s.strong, 'linked', s.linked)) AS spans""",
    )


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return one row per detector match, or a row with a null ``place`` if a text has no matches.

    Every finding involves an access key id, a run of hexadecimal digits, or a part with a colon or
    an equals sign. A prefilter skips the detectors for texts with none of these, i.e. most prose.
    """
    text = col("text")
    has_delimiter = text.contains(":") | text.contains("=")
    passes_prefilter = has_delimiter | text.contains("AKIA") | text.rlike(_HEX)
    matches = flatten(
        array(
            *(
                _extract_detector_matches(text, rank, detector)
                for rank, detector in enumerate(_DETECTORS)
            )
        )
    )
    return (
        docs.selectExpr(
            "monotonically_increasing_id() AS row", f"{DOC_ID} AS doc_id", TEXT
        )
        .toDF("row", "doc_id", "text")
        .select("row", "doc_id", posexplode_outer(when(passes_prefilter, matches)))
        .selectExpr("row", "doc_id", "pos AS place", "col.*")
    )


def _extract_detector_matches(text: Column, rank: int, detector: _Detector) -> Column:
    """Extract each match with its preceding ``gap``, as no built-in returns all match offsets."""
    matches = regexp_extract_all(text, lit(detector.pattern), 0).alias("match")
    pairs = arrays_zip(split(text, detector.pattern).alias("gap"), matches)
    match_structs = transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()),
        lambda pair: struct(
            lit(rank).alias("rank"),
            length(pair["gap"]).alias("gap"),
            length(pair["match"]).alias("length"),
            pair["match"].rlike(detector.check).alias("counts"),
        ),
    )
    return when(text.rlike(detector.pattern), match_structs).otherwise(array())


def _locate_valid_matches(matches: DataFrame) -> DataFrame:
    """Return the valid matches with their offsets and scope index."""

    def lookup_detector_field(field: str) -> Column:
        return get(lit([getattr(detector, field) for detector in _DETECTORS]), "rank")

    detector_window = Window.partitionBy("row", "rank").orderBy("place")
    doc_window = Window.partitionBy("row").orderBy("start")
    return (
        matches.filter("place IS NOT NULL")
        .repartition("row")
        .withColumn("kind", lookup_detector_field("name"))
        .withColumns(
            {
                "role": lookup_detector_field("role"),
                "strong": lookup_detector_field("strong"),
            }
        )
        .withColumn("end", F.sum(col("gap") + col("length")).over(detector_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(col("role") == "break").over(doc_window))
        .filter("counts AND role <> 'break'")
        .select("row", "scope", "rank", "kind", "role", "strong", "start", "end")
    )


def _find_nearby_roles(parts: DataFrame, max_distance: int) -> DataFrame:
    """Flag the other roles within ``max_distance`` of each part, omitting parts that have none."""

    def explode_bins(margin: int) -> DataFrame:
        bin_size = max(max_distance, 1)
        bins_sql = f"sequence((start - {margin:d}) DIV {bin_size:d}, (end + {margin:d}) DIV {bin_size:d})"
        return parts.selectExpr("*", f"explode({bins_sql}) AS stretch")

    other_parts = explode_bins(0).selectExpr(
        "row", "scope", "stretch", "struct(role, strong, start, end) AS other"
    )
    return (
        explode_bins(max_distance)
        .join(other_parts, ["row", "scope", "stretch"])
        .filter("role <> other.role")
        .filter(f"greatest(other.start - end, start - other.end) <= {max_distance:d}")
        .groupBy("row", "rank", "start")
        .agg(
            expr("bool_or(other.role = 'identifier') AS identifier_near"),
            expr("bool_or(other.role = 'secret') AS secret_near"),
            expr(
                "bool_or(other.role = 'secret' AND other.strong) AS strong_secret_near"
            ),
        )
    )


def secret_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong spans, plus all spans as a string."""

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return find_secrets(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(spans, s -> s.kind = '{detector.name}')) AS BIGINT) AS n_{detector.name}"
            for detector in _DETECTORS
            if detector.strong
        ),
        f"sha2({format_spans_sql('filter(spans, s -> s.strong)')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )
