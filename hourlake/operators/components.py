"""Compute the connected components of an arbitrary graph.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each node merges into its leader: the node with the smallest hash among itself and
its neighbours. The graph shrinks by a constant fraction per iteration, so even a chain of n nodes
takes only about log n iterations, and most small components are resolved in the first.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hourlake.operators.hot_keys import find_hot_keys, join_with_salted_hot_keys
from hourlake.scratch import materialize, store, temporary_folder


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its ``component``, identified by a member node.

    ``edges_df`` is read twice, so it should be materialised. Each iteration is also materialised to
    truncate lineage and tolerate executor loss. A high-degree node's neighbours are reduced by
    partial aggregation and never collected, and its rows are salted across all tasks in every join.
    """
    with temporary_folder(edges_df.sparkSession, "contraction") as folder:
        iterations: list[tuple[DataFrame, list[int]]] = []
        for iteration in count():
            leaders_df = store(
                _select_leaders(edges_df, iteration), f"{folder}/leaders-{iteration}"
            )
            iterations.append(
                (leaders_df.drop("degree"), find_hot_keys(leaders_df, "node", "degree"))
            )
            edges_df = store(
                _contract_edges(edges_df, *iterations[-1]),
                f"{folder}/edges-{iteration}",
            )
            if edges_df.isEmpty():
                break
        # Work backwards from the last, smallest iteration so each large table is joined only once.
        components_df, _ = iterations.pop()
        for leaders_df, hot_key_hashes in reversed(iterations):
            components_df = _propagate_leaders(
                components_df, leaders_df, hot_key_hashes
            )
        return materialize(components_df.toDF("node", "component"), "components")


def _select_leaders(edges_df: DataFrame, iteration: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> str:
        return (
            f"struct(xxhash64({iteration:d}, {endpoint}) AS draw, {endpoint} AS node)"
        )

    candidates_df = edges_df.selectExpr(
        "a", "b", f"least({build_sort_key('a')}, {build_sort_key('b')}) AS best"
    )
    endpoints_df = candidates_df.selectExpr("explode(array(a, b)) AS node", "best")
    leader = expr("min(best).node AS leader")
    return endpoints_df.groupBy("node").agg(leader, F.count("*").alias("degree"))


def _contract_edges(
    edges_df: DataFrame, leaders_df: DataFrame, hot_key_hashes: list[int]
) -> DataFrame:
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        edges_df = join_with_salted_hot_keys(
            edges_df,
            leaders_df.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            hot_key_hashes,
            spread_by=other_endpoint,
        )
    return (
        edges_df.filter("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _propagate_leaders(
    components_df: DataFrame, leaders_df: DataFrame, hot_key_hashes: list[int]
) -> DataFrame:
    """Map each node in an earlier iteration's ``leaders_df`` to its leader's final component.

    Nodes merge into neighbours, so only that iteration's ``hot_key_hashes`` can skew the join.
    """
    joined_df = join_with_salted_hot_keys(
        leaders_df,
        components_df.toDF("leader", "final"),
        "leader",
        hot_key_hashes,
        spread_by="node",
    )
    return joined_df.selectExpr("node", "coalesce(final, leader) AS leader")
