"""Test skew-resistant algorithms against brute-force reference results."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.types import StructType

from hourlake.audits.job_log import job_log_transition_audit_query, audit_transitions
from hourlake.operators.components import connected_components
from hourlake.operators.itemsets import find_frequent_itemsets
from hourlake.operators.quantiles import compute_exact_percentiles
from hourlake.reports.audience import (
    audience_segment_overlap_query,
    request_burst_users,
    segment_overlap,
)
from hourlake.sources.tables import read_table, read_tables
from tests.compare import assert_same_rows, get_sql_path, run_duckdb_query
from tests.rows import frame, request


def table(spark, rows, schema_ddl):
    schema = StructType.fromDDL(schema_ddl)
    return frame(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(400)] + [("loop", "loop")]
    edges += [(f"spoke{n}", "hub") for n in range(400)]
    edges += [(str(rng.randrange(500)), str(rng.randrange(500))) for _ in range(250)]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        expected.update(
            dict.fromkeys(expected[a] | expected[b], expected[a] | expected[b])
        )

    edges_df = table(spark, edges, "a string, b string")
    actual = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )


def test_frequent_itemsets_min_support_is_inclusive(spark):
    rng = random.Random(0)
    baskets = [rng.sample("abcdefghijkl", rng.randint(0, 8)) for _ in range(93)]
    baskets += [list("uvwxyz")] * 7
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    baskets_df = table(
        spark, [(basket,) for basket in [*baskets, None]], "items array<string>"
    )
    itemsets = find_frequent_itemsets(baskets_df, Fraction(7, 100)).collect()
    assert_same_rows(
        [(sorted(items), count, support) for items, count, support in itemsets],
        [(items, count, count / 100) for items, count in counts.items() if count >= 7],
    )


def test_percentiles_are_exact_across_blocks(spark):
    rng = random.Random(0)
    groups = {
        "wide": [rng.randint(-(10**5), 10**5) for _ in range(999)],
        "tied": [4_095] * 10 + [4_096] * 10,
        "single": [-(2**63)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    percents = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    counts = [(*row, n) for row, n in Counter(rows).items()]
    histogram_df = table(spark, counts, "name string, value long, n long")
    result_df = compute_exact_percentiles(histogram_df, ["name"], "value", percents)
    expected = [
        (
            name,
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percents.values()
            ),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("span", [1, 10])
def test_bursts_are_counted_across_time_buckets(spark, span):
    rng = random.Random(span)
    events = [
        (rng.choice("uvw"), rng.choice("abcde"), rng.randint(-40, 40))
        for _ in range(400)
    ]
    events += [("x", "a", time) for time in (-2, -1, 7)] + [
        ("y", "a", time) for time in (0, 5, 10)
    ]
    expected = []
    for user in "uvwxy":
        times = sorted(
            time for event_user, _, time in set(events) if event_user == user
        )
        counts = [sum(time - span < other <= time for other in times) for time in times]
        if max(counts) > 2:
            peak_time = times[counts.index(max(counts))]
            expected.append(
                (user, max(counts), peak_time, len(times), sum(n > 2 for n in counts))
            )
    log_df = frame(
        spark, [request(userid=u, keypart=k, timeusec2=str(t)) for u, k, t in events]
    )
    assert_same_rows(
        request_burst_users(log_df, limit=2, span=span).collect(), expected
    )


def test_segment_overlap_is_independent_of_block_size(spark, awkward_dir):
    result_df = segment_overlap(read_table(spark, awkward_dir, "ad_log"), block_size=2)
    expected = run_duckdb_query(
        awkward_dir, get_sql_path(audience_segment_overlap_query).read_text()
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("block_versions", [1, 2])
def test_transition_audit_is_independent_of_block_size(
    spark, awkward_dir, block_versions
):
    tables = read_tables(spark, awkward_dir, "job_log", "job_log_changes")
    expected = run_duckdb_query(
        awkward_dir, get_sql_path(job_log_transition_audit_query).read_text()
    )
    assert_same_rows(audit_transitions(*tables, block_versions).collect(), expected)
