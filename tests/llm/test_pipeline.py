"""Test that the corpus pipeline applies every stage and writes tokens in training order."""

import pytest

import corpus_pipeline
from hourlake.llm.mixing import mix_sources, assign_schedules_round_robin
from hourlake.llm.token_store import TokenStore
from tests.faults import losing_shuffle_output
from tests.llm.corpus import documents, make_edge_case_rows, table
from tests.llm.test_decontamination import ITEMS_SCHEMA, QUESTION
from tests.llm.test_token_store import encode_texts
from tests.llm.test_toxicity import LABELS_SCHEMA, make_forum_posts


@pytest.fixture
def data_dir_with(spark, tmp_path):
    def write_input_tables(rows):
        labels = [(n, int(n % 5 == 0)) for n in range(150)]
        documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        table(spark, labels, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
        table(spark, [(1, QUESTION)], ITEMS_SCHEMA).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_input_tables


def test_stores_only_clean_documents_despite_executor_loss(spark, data_dir_with):
    rejected_rows = [
        (300, make_forum_posts()[1][1].upper()),
        (301, f"Answer this: {QUESTION}"),
    ]
    data_dir = data_dir_with(make_forum_posts() + rejected_rows + make_edge_case_rows())
    with losing_shuffle_output(spark):
        stored_rows = (
            corpus_pipeline.run(spark, data_dir, f"{data_dir}/store")
            .sort("start")
            .collect()
        )

    clean_df = documents(
        spark, [row for row in make_forum_posts() if row[0] % 5] + make_edge_case_rows()
    )
    curriculum = mix_sources(clean_df, assign_schedules_round_robin(clean_df)).collect()
    assert [row.doc_id for row in stored_rows] == [row.doc_id for row in curriculum]
    first_post = next(row for row in curriculum if row.doc_id in range(200))
    token_ids = TokenStore.open(f"{data_dir}/store").get(first_post.doc_id)
    assert token_ids.tolist() == [*encode_texts([first_post.text])[0], 2]


def test_empty_input_produces_empty_store(spark, data_dir_with):
    assert corpus_pipeline.run(spark, data_dir_with([])).isEmpty()
