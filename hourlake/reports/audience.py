"""Audience reports: reach, segment overlap, identity clusters and request bursts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    sort_array,
)
from pyspark.sql.types import BinaryType, DateType, LongType, StructField, StructType

from hourlake.functions.text import is_present, null_if_empty
from hourlake.operators.components import connected_components
from hourlake.operators.hot_keys import find_hot_keys, join_with_salted_hot_keys
from hourlake.operators.transform import select_typed
from hourlake.scratch import materialize, create_scratch_folder
from hourlake.sources.files import FileSystem, read_folders
from hourlake.sources.tables import read_table

# Reach uses HyperLogLog with 2^13 registers: at most 8 KiB per sketch, about 1% standard error.
_SKETCH_BITS = 13

REACH_SUMMARY_SCHEMA = StructType(
    [
        StructField("advertiserid", LongType()),
        StructField("impressions", LongType()),
        StructField("users", BinaryType()),
        StructField("data_date", DateType()),
    ]
)


def store_reach_summaries(log: DataFrame, path: str) -> None:
    """Write daily impressions and HLL user sketches per advertiser, overwriting the log's days."""
    summaries = (
        select_typed(log, "advertiserid", "data_date", "userid", "impressions")
        .filter(
            is_present("userid") & expr("impressions > 0 AND advertiserid IS NOT NULL")
        )
        .groupBy("advertiserid", "data_date")
        .agg(
            F.sum("impressions").alias("impressions"),
            hll_sketch_agg("userid", _SKETCH_BITS).alias("users"),
        )
    )
    writer = summaries.write.partitionBy("data_date").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")


def estimate_advertiser_reach(
    spark: SparkSession, path: str, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Estimate daily and overall (period 'all') reach per advertiser from the stored summaries."""
    existing_paths = [path] if FileSystem(spark, path).exists(path) else []
    return (
        read_folders(spark, REACH_SUMMARY_SCHEMA, existing_paths)
        .filter(
            f"data_date BETWEEN DATE'{first.isoformat()}' AND DATE'{last.isoformat()}'"
        )
        .withColumn("period", expr("explode(array(string(data_date), 'all'))"))
        .groupBy("advertiserid", "period")
        .agg(
            F.sum("impressions").alias("impressions"),
            hll_sketch_estimate(hll_union_agg("users")).alias("reach"),
        )
    )


def segment_overlap(log: DataFrame, block_size: int = 256) -> DataFrame:
    """Compute user counts and the Jaccard index for each pair of overlapping audience segments.

    This is a tiled multiplication of the sparse user-by-segment matrix with its transpose. Each
    user's segments are split into blocks of ``block_size``, and a tile is a pair of blocks, so a
    user with many segments is spread across tasks. Identical tiles are expanded once, weighted by
    user count, and aggregated map-side, so only totals per segment pair are shuffled.
    """
    user_segments = (
        select_typed(log, "userid", "audiencesegmentids")
        .filter(is_present("userid"))
        .select("userid", explode_outer("audiencesegmentids").alias("segment"))
        .dropna()
        .distinct()
    )
    segment_rank = row_number().over(Window.partitionBy("userid").orderBy("segment"))
    blocks = materialize(
        user_segments.withColumn("block", floor((segment_rank - 1) / block_size))
        .groupBy("userid", "block")
        .agg(sort_array(collect_list("segment")).alias("segments")),
        "user-segments",
    )
    tiles = (
        blocks.toDF("userid", "row_block", "row_segments")
        .join(blocks.toDF("userid", "column_block", "column_segments"), "userid")
        .filter("row_block <= column_block")
        .groupBy("row_segments", "column_segments")
        .agg(count("*").alias("users"))
    )
    overlaps = (
        tiles.selectExpr(
            "explode(row_segments) AS segment_a", "column_segments", "users"
        )
        .selectExpr("segment_a", "explode(column_segments) AS segment_b", "users")
        .filter("segment_a < segment_b")
        .groupBy("segment_a", "segment_b")
        .agg(F.sum("users").alias("shared_users"))
    )
    segment_sizes = (
        blocks.select(explode("segments").alias("segment")).groupBy("segment").count()
    )
    return (
        overlaps.join(segment_sizes.toDF("segment_a", "users_a"), "segment_a")
        .join(segment_sizes.toDF("segment_b", "users_b"), "segment_b")
        .selectExpr(
            *("segment_a", "segment_b", "users_a", "users_b", "shared_users"),
            "shared_users / (users_a + users_b - shared_users) AS jaccard",
        )
    )


def request_burst_users(
    log: DataFrame, limit: int = 20, span: int = 60_000_000
) -> DataFrame:
    """Find users who made more than ``limit`` distinct requests within ``span`` microseconds.

    Time is bucketed into frames of length ``span``. A request enters the sliding count at its
    offset in its own frame and leaves at the same offset in the next. The count is then a running
    sum within one frame, which takes linear time and limits each sort to two frames of a user's
    timestamps.
    """
    requests = select_typed(log, "userid", "keypart", "timeusec2").filter(
        is_present("userid")
    )
    frame_expr = f"timeusec2 DIV {span:d} - if(timeusec2 % {span:d} < 0, 1, 0)"
    request_counts = (
        requests.filter(is_present("keypart") & col("timeusec2").isNotNull())
        .groupBy("userid", "timeusec2")
        .agg(count_distinct("keypart").alias("n"))
    )
    deltas = request_counts.selectExpr(
        *("userid", "timeusec2", f"pmod(timeusec2, {span:d}) AS offset"),
        f"stack(2, {frame_expr}, n, 0L, {frame_expr} + 1, 0L, n) AS (frame, entering, leaving)",
    )
    window = Window.partitionBy("userid", "frame").orderBy("offset")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    burst_size = F.sum("leaving").over(full_window) + expr(
        "sum(entering - leaving)"
    ).over(window)
    return (
        deltas.withColumn("burst", burst_size)
        .filter("entering > 0")
        .groupBy("userid")
        .agg(
            F.max("burst").alias("peak_requests"),
            expr("min_by(timeusec2, struct(-burst, timeusec2)) AS peak_timeusec2"),
            F.sum("entering").alias("requests"),
            expr(f"sum(if(burst > {limit:d}, entering, 0)) AS burst_requests"),
        )
        .filter(col("peak_requests") > limit)
    )


def identity_clusters(log: DataFrame) -> DataFrame:
    """Assign each user to its connected component in the graph of user-account sign-ins."""
    # Prefix node IDs by type so that a user and an account with the same ID do not collide.
    edges = materialize(
        log.filter(is_present("userid"))
        .select(
            concat(lit("u"), "userid").alias("a"),
            concat(lit("a"), null_if_empty("publisherprovidedid")).alias("b"),
        )
        .distinct(),
        "links",
    )
    nodes = connected_components(edges.filter("b IS NOT NULL"))
    clusters = materialize(
        nodes.groupBy("component").agg(
            expr("min(node) FILTER (WHERE node LIKE 'u%') AS first_user"),
            expr("count_if(node LIKE 'u%') AS users"),
            expr("count_if(node LIKE 'a%') AS accounts"),
        ),
        "clusters",
    )
    hot_keys = find_hot_keys(clusters, "component", "users + accounts")
    return (
        edges.selectExpr("a AS node")
        .distinct()
        .join(
            join_with_salted_hot_keys(
                nodes, clusters, "component", hot_keys, spread_by="node"
            ),
            "node",
            "left",
        )
        .selectExpr(
            "substr(node, 2) AS userid",
            "substr(coalesce(first_user, node), 2) AS cluster_id",
            "coalesce(users, 1) AS cluster_users",
            "coalesce(accounts, 0) AS cluster_accounts",
        )
    )


def approx_advertiser_reach_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily summaries and use them to estimate each advertiser's reach."""
    path = create_scratch_folder(spark, "reach")
    store_reach_summaries(read_table(spark, data_dir, "ad_log"), path)
    return estimate_advertiser_reach(spark, path)


def audience_segment_overlap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the user overlap between pairs of audience segments."""
    return segment_overlap(read_table(spark, data_dir, "ad_log"))


def request_burst_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users with more than 20 requests in a minute as likely invalid traffic."""
    return request_burst_users(read_table(spark, data_dir, "ad_log"))


def identity_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clusters of device IDs linked through shared accounts."""
    return identity_clusters(read_table(spark, data_dir, "ad_log"))
