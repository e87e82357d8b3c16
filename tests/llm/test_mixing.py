"""Test that source targets match iterative redistribution and ordering follows the schedules."""

import re
from collections import Counter
from itertools import accumulate, cycle

import pyarrow as pa
import pytest

from hourlake.llm.mixing import (
    Budget,
    curriculum_mix_query,
    mix_sources,
    plan_mix,
    assign_schedules_round_robin,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, plain, make_text, table

pytestmark = pytest.mark.usefixtures("built_in_functions_only")

SCHEDULES_SCHEMA = pa.schema({"source": pa.string(), "weights": pa.list_(pa.float64())})


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_shares(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped, weights = capped | newly_capped, {
            source: w for source, w in weights.items() if source not in newly_capped
        }


def test_each_source_is_within_half_a_document_of_target(spark, tmp_path):
    sources = ["hot"] * 6 + ["Z", "é", "😀", "\uffff", "", None, None, "s10", "s2"]
    rows = [
        (n, make_text(n, n % 37), "en", sources[n % len(sources)]) for n in range(900)
    ]
    rows += [(900, None, "en", "wordless"), (901, make_text(0, 300), "en", "tiny")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += count_words(text)
    targets = compute_expected_shares(sizes)

    actual = curriculum_mix_query(spark, str(tmp_path)).collect()
    expected = [
        (n, count_words(text), sizes[source], targets[source])
        for n, text, _, source in rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for row in actual:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[rows[row.doc_id][3]] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 18 for source, target in targets.items()
    )


def test_mix_follows_schedules_and_is_deterministic(spark):
    schedules = {
        "early": [2.0, 0.0, 0.0],
        "middle": [0.0, 2.0, 0.0],
        "late": [0.0, 0.0, 2.0],
    }
    sources = [*schedules] * 400
    docs_df = documents(
        spark, [(n, "two words", "en", source) for n, source in enumerate(sources)]
    )
    plans = [
        plan_mix(
            df, table(spark, schedules.items(), SCHEDULES_SCHEMA), Budget(share=1)
        ).copies
        for df in (docs_df, docs_df.repartition(5))
    ]
    copies, repartitioned_copies = (
        plan.orderBy("position").collect() for plan in plans
    )
    assert copies == repartitioned_copies
    assert [row.position for row in copies] == list(range(0, 2400, 2))
    cumulative_early_counts = list(
        accumulate(sources[row.key.doc_id] == "early" for row in copies)
    )
    for index in range(0, 1200, 50):
        progress = min(index / 1200, 0.5)
        assert cumulative_early_counts[index] == pytest.approx(
            1200 * (progress - progress**2), abs=2
        )
        assert copies[index].moment == pytest.approx(index / 1200, abs=0.003)


def test_handles_edge_case_rows_and_malformed_schedules(spark):
    schedules = [("web", [1.0]), ("web", [3.0, None]), ("books", [float("nan"), -1.0])]
    schedules += [("", []), ("absent", [9.0])]
    result_df = mix_sources(
        documents(spark, make_edge_case_rows()),
        table(spark, schedules, SCHEDULES_SCHEMA),
    )
    web_rows = {row for row in make_edge_case_rows() if row[3] == "web" and row[1]}
    assert_same_rows(plain(result_df.collect()), [*web_rows, *web_rows])


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert mix_sources(docs_df, assign_schedules_round_robin(docs_df)).isEmpty()


def test_accepts_numeric_or_all_null_source_column(spark):
    docs_df = spark.sql("SELECT 1 AS doc_id, 'a b' AS text, NULL AS source")
    schedules_df = spark.sql(
        "VALUES (NULL, array(1)), (7, array(1)) AS schedules(source, weights)"
    )
    assert plan_mix(docs_df, schedules_df, Budget(share=2)).copies.count() == 2


def test_skewed_null_source_meets_target_with_auto_broadcast_disabled(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'a b' AS text",
        "if(id % 2 = 0, NULL, string(id % 10)) AS source",
    )
    schedules_df = (
        docs_df.select("source").distinct().selectExpr("source", "array(1) AS weights")
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        copies_df = plan_mix(docs_df, schedules_df, Budget(share=1)).copies
        counts = copies_df.selectExpr(
            "count_if(key.doc_id % 2 = 0)", "count(*)"
        ).first()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert tuple(counts) == (5_000, 30_000)
