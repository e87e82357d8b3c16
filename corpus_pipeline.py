"""Preprocess raw documents into a stream of token IDs for training.

    spark-submit --py-files hourlake.zip corpus_pipeline.py DATA_DIR STORE

``DATA_DIR`` contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. The token
store is written to the new directory ``STORE``. Each stage's output is materialized as Parquet
under ``spark.checkpoint.dir`` and read back by the next stage. All stages except the last preserve
their input columns, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from hourlake.llm.decontamination import drop_contaminated
from hourlake.llm.documents import read_documents
from hourlake.llm.mixing import mix_sources, assign_schedules_round_robin
from hourlake.llm.simhash import drop_near_duplicates
from hourlake.llm.token_store import file_order, with_checksums, write_token_store
from hourlake.llm.tokenizer import Tokenizer
from hourlake.llm.toxicity import drop_toxic
from hourlake.scratch import materialize, create_scratch_folder
from hourlake.session import get_session
from hourlake.sources.tables import read_table


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.3. Null text is scored as empty; duplicates are kept."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more benchmark overlap. Keep duplicates and texts with no words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each distinct document up to twice, in training order. Drop texts with no words."""
    return mix_sources(docs, assign_schedules_round_robin(docs))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Tokenize all rows into a token store in input file order, and list the stored documents.

    Null text is stored as empty text. ``path`` defaults to a new scratch directory.
    """
    path = path or create_scratch_folder(spark, "tokens")
    return with_checksums(
        write_token_store(docs, path, Tokenizer(spark), file_order()).scan(spark)
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Run all stages and return ``doc_id, start, n_tokens, ids_crc32`` for each stored row."""
    *preprocessing_stages, (_, write_tokens) = STAGES
    docs = read_documents(spark, sf_dir)
    for name, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return write_tokens(spark, docs, sf_dir, path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("store")
    arguments = parser.parse_args()
    stored = run(get_session("corpus_pipeline"), arguments.data_dir, arguments.store)
    stored.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
