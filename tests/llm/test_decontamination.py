"""Test benchmark contamination detection against a brute-force reference."""

import random
import re

import duckdb
import pyarrow as pa
import pytest

from hourlake.llm.decontamination import (
    ContaminationConfig,
    benchmark_contamination_query,
    drop_contaminated,
    find_contamination,
    remove_hit_spans,
)
from tests.compare import assert_same_rows, get_sql_path
from tests.llm.corpus import documents, make_edge_case_rows, plain, make_text, table

pytestmark = pytest.mark.usefixtures("built_in_functions_only")

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
QUESTION = make_text("question", 13)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_expected_contamination(text, items, window_size):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        length = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
            if length
        }
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.update([] if item_id is None else [str(item_id)])
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_bytes", [2**28, 2000])
def test_hits_match_brute_force_regardless_of_broadcast_size(spark, broadcast_bytes):
    rng = random.Random(1)

    def make_random_text(count):
        return "".join(rng.choice("aAbéÉ7") + rng.choice(" ,\n_") for _ in range(count))

    items = [
        (n, make_random_text(length))
        for n, length in zip((2, 10, 10, 3, None), (3, 9, 4, 5, 4))
    ]
    items += [(7, None), (8, "?!"), (9, "ünï"), (11, "İß ΣΑΣ"), items[0]]
    rows = [
        (n, make_random_text(rng.randrange(200))) for n in range(60)
    ] + make_edge_case_rows()
    config = ContaminationConfig(window_words=5, broadcast_bytes=broadcast_bytes)
    result_df = find_contamination(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA), config
    )
    expected = [
        (doc_id, *find_expected_contamination(text, items, 5))
        for doc_id, text in {row[:2] for row in rows}
    ]
    assert_same_rows(result_df.drop("key", "spans").collect(), expected)


def test_drops_documents_at_five_percent_contamination(spark):
    expected = [
        (2, f"{QUESTION} {make_text(2, 248)}", None, None),
        *make_edge_case_rows(),
    ]
    rows = [
        (1, f"{make_text(1, 247)}. {QUESTION.upper()}"),
        (None, QUESTION),
        *expected,
    ]
    result_df = drop_contaminated(
        documents(spark, rows), table(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    )
    assert_same_rows(plain(result_df.collect()), expected)


def test_removes_hit_spans_and_preserves_remaining_text(spark):
    cases = {
        f"  Keep É, {QUESTION.upper()}! And: {QUESTION}, {QUESTION} it.": "  Keep É, And: it.",
        f"({QUESTION})": "(",
    }
    rows = [*enumerate(cases), *make_edge_case_rows()]
    result_df = remove_hit_spans(
        documents(spark, rows), table(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    )
    expected = [
        (n, text, None, None) for n, text in enumerate(cases.values())
    ] + make_edge_case_rows()
    assert_same_rows(plain(result_df.collect()), expected)


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = documents(spark, [(1, QUESTION)])
    items_df = table(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 1
    assert find_contamination(docs_df.limit(0), items_df).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    expected = connection.sql(get_sql_path(benchmark_contamination_query).read_text())
    result_df = benchmark_contamination_query(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())
