"""Find and remove benchmark text in training documents, using only built-in functions.

Texts are split into words on ASCII punctuation, whitespace and control characters, with A-Z
lowercased. A benchmark *n-gram* is ``window_words`` consecutive words of an item, or the whole item
if it is shorter. The n-gram hashes are broadcast and joined against every position of every
document, and each hit is verified word by word to rule out hash collisions. Finding hits does not
shuffle document text.

Edge cases: null and empty texts have no words, whether they are documents or items. Rows with the
same id and text count as one document, and items with the same id count as one item. An item with a
null id produces hits but is not listed. A null doc_id is treated like any other id. With an empty
benchmark, every document is clean.
"""

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract,
    regexp_extract_all,
    translate,
    when,
)

from hourlake.llm.documents import KEY, TEXT, pack_rows, read_documents, drop_rejected
from hourlake.scratch import materialize
from hourlake.sources.tables import read_table

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Memory overhead of a broadcast table, per string (excluding its contents) and per row.
_STRING_BYTES, _ROW_BYTES = 16, 96


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection.

    A document is contaminated if hits cover at least ``1 / one_word_in`` of its words. If the
    benchmark n-grams exceed ``broadcast_bytes``, they are hash-partitioned into shards of that
    size, and the documents are scanned once per shard. Sharding does not change the result.
    """

    window_words: int = 13
    one_word_in: int = 20
    broadcast_bytes: int = 256 * 1024**2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Match ``docs`` against ``benchmark`` items ``(item_id, text)``; return one row per document.

    The columns are ``key``, ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matched n-gram),
    ``item_ids`` (sorted as strings), ``spans`` (maximal runs of matched words, 0-based, end
    exclusive) and ``contaminated``.
    """
    ngrams = materialize(
        _build_benchmark_ngrams(benchmark, config.window_words), "windows"
    )
    lengths, total_bytes = ngrams.selectExpr(
        "collect_set(size(window))",
        f"""sum(aggregate(concat(window, item_ids), {_ROW_BYTES}L,
                (bytes, word) -> bytes + octet_length(word) + {_STRING_BYTES}))""",
    ).first()
    num_shards = math.ceil((total_bytes or 1) / config.broadcast_bytes)
    scans = (
        _find_ngram_hits(
            docs,
            ngrams.filter(pmod("hash", num_shards) == shard),
            lengths or [config.window_words],
        )
        for shard in range(num_shards)
    )
    hits = reduce(DataFrame.union, [materialize(scan, "hits") for scan in scans])
    hits_by_doc = hits.groupBy("key", "n_words").agg(
        _sorted_union(
            "if(item_ids IS NULL, NULL, sequence(start, start + length - 1))", "hit"
        ),
        _sorted_union("item_ids", "item_ids"),
    )
    return hits_by_doc.selectExpr(
        "key",
        "key.doc_id",
        "n_words",
        "CAST(size(hit) AS BIGINT) AS n_hit",
        "item_ids",
        """zip_with(
            filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),
            filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),
            (head, tail) -> named_struct('start', head, 'end', tail + 1)) AS spans""",
        f"size(hit) > 0 AND {config.one_word_in:d}L * size(hit) >= n_words AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the uncontaminated rows of ``docs`` unchanged, including duplicates."""
    contaminated = find_contamination(docs, benchmark, config).filter("contaminated")
    return drop_rejected(docs, materialize(contaminated.select("key"), "contaminated"))


def remove_hit_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Remove matched words and their trailing separators from each text, keeping every row."""
    docs_with_hits = find_contamination(docs, benchmark, config).filter("n_hit > 0")
    spans = materialize(docs_with_hits.select("key", "spans"), "spans")
    text = make_valid_utf8("row.text")
    tokens = regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    unmatched_text_sql = """array_join(flatten(zip_with(
        array_prepend(spans.end, 0), array_append(spans.start, size(pieces)),
        (low, high) -> slice(pieces, low + 1, high - low))), '')"""
    cleaned_text = concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0), expr(unmatched_text_sql)
    )
    return (
        pack_rows(docs)
        .join(spans, "key", "left")
        .withColumn("pieces", when(col("spans").isNotNull(), tokens))
        .select(
            col("row")
            .withField("text", coalesce(cleaned_text, "row.text"))
            .alias("row")
        )
        .select("row.*")
    )


def _tokenize_words() -> Column:
    lowercased = translate(expr(TEXT), string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(f"[^{_SEPARATORS}]+"), 0).alias("words")


def _hash_ngrams(tokenized: DataFrame, lengths: list[int]) -> DataFrame:
    """Explode ``words`` into one row per n-gram, with its ``start``, ``length`` and ``hash``.

    A text shorter than ``length`` yields a single row at start 0. Each word is hashed once, not
    once per n-gram.
    """
    return (
        tokenized.selectExpr("*", "transform(words, word -> xxhash64(word)) AS hashes")
        .withColumn("length", explode(lit(lengths)))
        .selectExpr(
            "*", "explode(sequence(0, greatest(size(words) - length, 0))) AS start"
        )
        .selectExpr("*", "xxhash64(slice(hashes, start + 1, length)) AS hash")
    )


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    items = benchmark.select(col("item_id").cast("string"), _tokenize_words()).filter(
        "size(words) > 0"
    )
    return (
        _hash_ngrams(items, [ngram_size])
        .groupBy("hash", expr("slice(words, start + 1, length) AS window"))
        .agg(array_sort(collect_set("item_id")).alias("item_ids"))
    )


def _find_ngram_hits(
    docs: DataFrame, ngrams: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return verified hits, plus placeholders with null ``item_ids`` to retain clean documents."""
    return (
        _hash_ngrams(docs.select(expr(KEY).alias("key"), _tokenize_words()), lengths)
        .join(broadcast(ngrams), "hash", "left")
        .selectExpr(
            "key",
            "CAST(size(words) AS BIGINT) AS n_words",
            "start",
            "length",
            """if(array_size(window) <=> length AND window = slice(words, start + 1, length),
                  item_ids, NULL) AS item_ids""",
        )
        .filter("start = 0 OR item_ids IS NOT NULL")
    )


def _sorted_union(array_sql: str, alias: str) -> Column:
    return expr(
        f"sort_array(array_distinct(flatten(collect_set({array_sql})))) AS {alias}"
    )


def benchmark_contamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )
