"""Test that incremental totals match a full recount under replays, crashes and concurrency."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hourlake.llm.token_counts import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from hourlake.llm.tokenizer import Tokenizer
from hourlake.sources.files import FileSystem
from tests.compare import assert_same_rows
from tests.faults import SimulatedCrash, failing
from tests.llm.corpus import documents, make_edge_case_rows, make_text
from tests.llm.test_token_store import encode_texts, get_tokenizer_path


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path))


@pytest.fixture
def one_document(spark):
    counts_df = spark.sql(
        "SELECT 'web' source, 'en' lang, 'v1' tokenizer, 5 n_tokens, 9 n_bytes"
    )
    return build_insert_deltas(counts_df)


def compute_expected_counts(rows, version, tokenizer_file):
    totals = {}
    for (_, text, lang, source), token_ids in zip(
        rows, encode_texts((row[1] for row in rows), tokenizer_file)
    ):
        n_documents, n_tokens, n_bytes = totals.get((source, lang), (0, 0, 0))
        totals[source, lang] = (
            n_documents + 1,
            n_tokens + len(token_ids),
            n_bytes + len((text or "").encode()),
        )
    return [(*group, version, *sums) for group, sums in totals.items()]


def test_insert_delete_and_update_deltas_match_full_recount(spark, rollup):
    deleted_rows = [(1, make_text(1, 9), "it", "spam")]
    old_rows = [(2, make_text(2, 40), "en", "web")]
    new_rows = [(2, make_text(3, 7), "fr", "web")]
    expected = []
    for tokenizer_file in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer = Tokenizer(spark, get_tokenizer_path(tokenizer_file))
        initial_df, deleted_df, before_df, after_df = (
            count_tokens(documents(spark, rows), tokenizer)
            for rows in (
                deleted_rows + old_rows + make_edge_case_rows(),
                deleted_rows,
                old_rows,
                new_rows,
            )
        )
        rollup.commit(f"load-{tokenizer_file}", build_insert_deltas(initial_df))
        rollup.commit(
            f"edit-{tokenizer_file}",
            build_delete_deltas(deleted_df).union(
                build_update_deltas(before_df, after_df)
            ),
        )
        expected += compute_expected_counts(
            new_rows + make_edge_case_rows(), tokenizer.version, tokenizer_file
        )
    assert_same_rows(rollup.totals().collect(), expected)


@pytest.mark.parametrize("after", [False, True])
def test_commit_is_idempotent_when_retried_after_crash(rollup, one_document, after):
    rollup.commit(0, one_document)
    with failing(FileSystem, "try_rename", SimulatedCrash, after), pytest.raises(
        SimulatedCrash
    ):
        rollup.commit(1, one_document)
    assert rollup.totals().first().n_documents == 1 + after
    assert rollup.commit(1, one_document) is not after
    assert rollup.totals().collect() == [("web", "en", "v1", 2, 10, 18)]


def test_concurrent_writers_commit_each_batch_exactly_once(rollup, one_document):
    with ThreadPoolExecutor(6) as pool:
        committed = list(
            pool.map(lambda batch_id: rollup.commit(batch_id, one_document), "aaabbc")
        )
    assert (sum(committed), rollup.batches()) == (3, ["a", "b", "c"])
    assert rollup.totals().first().n_tokens == 15


def test_commit_records_empty_batch_and_rejects_path_as_batch_id(
    spark, rollup, one_document
):
    assert rollup.totals().isEmpty()
    assert rollup.commit(
        "a", build_insert_deltas(count_tokens(documents(spark, []), Tokenizer(spark)))
    )
    assert not rollup.commit("a", one_document) and rollup.totals().isEmpty()
    with pytest.raises(ValueError, match="batch id"):
        rollup.commit("../a", one_document)
