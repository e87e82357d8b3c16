"""Test that block-max search is exact and toxicity scores generalize to held-out documents."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from hourlake.llm.block_max import BlockMaxIndex
from hourlake.llm.toxicity import (
    ToxicityConfig,
    drop_toxic,
    score_toxicity,
    toxicity_scores_query,
)
from hourlake.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, plain, make_text, table

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
# Nonsense words used as placeholders for toxic terms.
INSULTS = ["blorf", "snarg", "wubbit"]


def make_forum_posts():
    """Generate 200 posts, with two insults in every fifth post."""
    rng = random.Random(0)
    return [
        (
            n,
            " ".join([make_text(n, 80), *rng.sample(INSULTS, 2 * (n % 5 == 0))]),
            None,
            None,
        )
        for n in range(200)
    ]


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_index_top_k_matches_brute_force(block_size):
    rng = np.random.default_rng(block_size)
    vectors = rng.integers(1, 4, (400, 30)) * (rng.random((400, 30)) < 0.1) / 4
    rows, terms = np.nonzero(vectors)
    index = BlockMaxIndex(rows, terms, vectors[rows, terms], block_size)
    for query in vectors[:100]:
        dot_products = vectors @ query
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[row] > 0
        ]
        actual, scores = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        assert (actual.tolist(), scores.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        np.arange(6400), np.zeros(6400, int), np.linspace(0.1, 1, 6400)
    )
    scanned_blocks = []
    original_products = index._products
    monkeypatch.setattr(
        index,
        "_products",
        lambda *args: scanned_blocks.extend(args[0]) or original_products(*args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 2)[0].tolist() == [6399, 6398]
    assert len(scanned_blocks) == 2


def test_drops_unlabeled_toxic_posts_and_keeps_edge_case_rows(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(150)] + [
        (0, 1),
        (160, None),
        (999, 1),
        (None, 1),
    ]
    result_df = drop_toxic(
        documents(spark, make_forum_posts() + make_edge_case_rows()),
        table(spark, labels, LABELS_SCHEMA),
    )
    assert_same_rows(
        plain(result_df.collect()),
        [row for row in make_forum_posts() if row[0] % 5] + make_edge_case_rows(),
    )


def test_neighbours_come_from_bounded_sample_and_identical_texts_score_equally(spark):
    rows = [*make_forum_posts(), (500, make_forum_posts()[0][1], "fr", "other")]
    labels_df = table(spark, [(n, int(n % 5 == 0)) for n in range(200)], LABELS_SCHEMA)
    config = ToxicityConfig(neighbours=3, max_examples=120, max_postings=200)
    result_df = score_toxicity(documents(spark, rows), labels_df, config)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert rows_by_id[500][2:] == rows_by_id[0][2:]
    assert len(set(rows_by_id[0].terms) & set(INSULTS)) == 2
    assert all(
        neighbour.toxic == neighbour.texts and neighbour.cosine > 0.5
        for neighbour in rows_by_id[0].neighbours
    )
    text_counts = {
        neighbour.doc_id: neighbour.texts
        for row in rows_by_id.values()
        for neighbour in row.neighbours
    }
    assert 60 < sum(text_counts.values()) < 110
    assert (
        rows_by_id[1].terms == []
        and rows_by_id[1].score < 0.05 < 0.5 < rows_by_id[0].score
    )


@pytest.mark.parametrize(
    "labels, low, high", [([], 0, 0), ([(1, 0)], 0, 0), ([(1, 1)], 0.5, 1)]
)
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, low, high):
    scored_df = score_toxicity(
        documents(spark, make_forum_posts()[:5]), table(spark, labels, LABELS_SCHEMA)
    )
    (score,) = {row.score for row in scored_df.collect()}
    assert low <= score <= high


def test_empty_input_returns_no_rows(spark):
    assert drop_toxic(
        documents(spark, []), table(spark, [(1, 1)], LABELS_SCHEMA)
    ).isEmpty()


def test_held_out_scores_meet_recall_precision_and_calibration_targets(
    spark, large_sample_dir
):
    scored_df = toxicity_scores_query(spark, large_sample_dir)
    labeled_pdf = scored_df.join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert (
        labeled_pdf.held_out
        == [crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labeled_pdf.doc_id]
    ).all()
    held_out_pdf = labeled_pdf[labeled_pdf.held_out]
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() >= 0.9
    assert held_out_pdf.toxic[held_out_pdf.predicted == 1].mean() >= 0.9
    assert held_out_pdf.score.mean() == pytest.approx(
        held_out_pdf.toxic.mean(), abs=0.02
    )
