"""Mix sources into a training order with time-varying weights, using only built-in Spark functions.

A source's *schedule* lists its weights at evenly spaced points from the start to the end of
training, with linear interpolation in between. The word budget is allocated in proportion to the
area under each schedule. Any allocation that a source cannot supply within ``max_epochs`` is
redistributed proportionally to the others. Each source's documents are shuffled with a seed and
repeated in that order every epoch. A document is scheduled at the time when its source's cumulative
demand (the running integral of the schedule) reaches the document's midpoint, and sorting by that
time gives the training order. Documents are never split, so a source misses its target by at most
half a document. Neither a source nor the list of sources has to fit in one task or on the driver.

Edge cases: a null source is treated as a regular source. Null texts and texts without words have
size 0 and are never selected. Rows are deduplicated on id, source and text. A source with a missing
or zero-area schedule gets no allocation. Null, negative and non-finite weights count as 0. If a
source has several schedules, the greatest in array order is used. Ties in scheduled time are broken
by document id.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    xxhash64,
)

from hourlake.llm.documents import (
    TEXT,
    document_key_sql,
    pack_unique_rows,
    read_documents,
)
from hourlake.llm.skew import with_preceding_sum
from hourlake.operators.hot_keys import find_hot_keys, join_with_salted_hot_keys
from hourlake.scratch import materialize

# Mean weights are 5, 2 and 1. High-weight sources ramp down while low-weight sources ramp up.
DEFAULT_SCHEDULES = ((7.5, 2.5), (2.0, 2.0), (0.5, 1.5))

_KEY = document_key_sql("text", "source", "source IS NULL")
_SOURCE = "CAST(source AS STRING) AS source"
_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Budget:
    """Word budget: ``share`` times the corpus word count, capped at ``max_epochs`` per source."""

    share: float = 1.5
    max_epochs: int = 2
    seed: int = 0


class MixPlan(NamedTuple):
    """A mixing plan that holds document metadata but no text.

    ``documents`` has each document's ``key``, ``source``, ``size``, ``source_size`` and its
    source's ``target``. ``copies`` has one row per occurrence in the mix: ``key``, ``size``,
    ``epoch``, ``moment`` (scheduled time, 0 to 1) and ``position`` (number of preceding words).
    """

    documents: DataFrame
    copies: DataFrame


def plan_mix(
    docs: DataFrame, schedules: DataFrame, budget: Budget = Budget()
) -> MixPlan:
    """Build the mixing plan for ``docs`` from ``schedules (source, weights array<double>)``."""
    word_count = regexp_count(expr(TEXT), lit(_WORD)).cast("bigint")
    doc_sizes = docs.select(
        expr(_KEY).alias("key"), expr(_SOURCE), word_count.alias("size")
    ).distinct()
    doc_sizes = materialize(
        doc_sizes.withColumn("draw", xxhash64(lit(budget.seed), "key")), "sizes"
    )
    sources = materialize(_allocate_targets(doc_sizes, schedules, budget), "targets")

    doc_offsets = with_preceding_sum(
        doc_sizes, "ahead", "size", order=["draw", "key"], group=["source"]
    )
    doc_offsets = doc_offsets.withColumn("of", struct("source"))
    documents = join_with_salted_hot_keys(
        doc_offsets,
        sources,
        "of",
        find_hot_keys(sources, "of", "rows"),
        spread_by="key",
    )
    selected = (
        documents.filter("size > 0")
        .selectExpr("*", f"explode(sequence(0, {budget.max_epochs - 1:d})) AS epoch")
        .selectExpr("*", "epoch * source_size + ahead + size / 2 AS middle")
        .filter("middle <= target")
    )
    scheduled = materialize(
        _with_training_position(selected).select("key", "size", "epoch", "moment"),
        "moments",
    )
    copies = with_preceding_sum(
        scheduled, "position", "size", order=["moment", "key", "epoch"]
    )
    return MixPlan(
        documents.select("key", "source", "size", "source_size", "target"), copies
    )


def mix_sources(
    docs: DataFrame, schedules: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Return one row of ``docs`` per occurrence in the mix, range-sorted into training order."""
    copies = plan_mix(docs, schedules, budget).copies.select("key", "position")
    return (
        pack_unique_rows(docs, _KEY)
        .join(copies, "key")
        .orderBy("position")
        .select("row.*")
    )


def assign_schedules_round_robin(
    docs: DataFrame, schedules=DEFAULT_SCHEDULES
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, ordered by code point with nulls last."""
    sources = docs.selectExpr(
        _SOURCE, "source IS NULL AS unnamed", "1L AS one"
    ).distinct()
    ranked = with_preceding_sum(sources, "rank", "one", order=["unnamed", "source"])
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_index = (col("rank") % len(schedules)).cast("int")
    return ranked.select("source", get(schedule_array, schedule_index).alias("weights"))


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's ``weights`` (at least two) and the cumulative ``areas`` up to each."""
    sanitized_weights = (
        "transform(weights, w -> if(w > 0 AND w < double('inf'), double(w), 0D))"
    )
    return (
        schedules.filter("size(weights) > 0")
        .groupBy(expr(f"struct({_SOURCE}) AS of"))
        .agg(expr(f"max({sanitized_weights}) AS weights"))
        .selectExpr(
            "of", "if(size(weights) = 1, concat(weights, weights), weights) AS weights"
        )
        .selectExpr(
            "*",
            """transform(weights, (weight, i) ->
                (aggregate(slice(weights, 1, i + 1), 0D, (total, w) -> total + w)
                 - (weights[0] + weight) / 2) / (size(weights) - 1)) AS areas""",
        )
    )


def _allocate_targets(
    doc_sizes: DataFrame, schedules: DataFrame, budget: Budget
) -> DataFrame:
    """Allocate each source's ``target`` by water-filling: ``min(capacity, claim * water_level)``.

    ``claim`` is the area under the schedule, and sources saturate in order of ``capacity / claim``.
    Assuming all earlier sources are saturated gives one candidate level per source. No candidate
    exceeds the true level and one equals it, so the water level is their maximum.
    """
    sources = (
        doc_sizes.groupBy(struct("source").alias("of"))
        .agg(F.sum("size").alias("source_size"), count("*").alias("rows"))
        .join(_integrate_schedules(schedules), "of", "left")
        .withColumn("claim", expr("coalesce(try_element_at(areas, -1), 0D)"))
        .withColumn("capacity", col("source_size") * budget.max_epochs)
    )
    sources = materialize(sources, "sources")
    total_words, total_weight = sources.selectExpr(
        "sum(source_size)", "sum(claim)"
    ).first()
    active_sources = sources.filter("claim > 0").selectExpr(
        "*", "capacity / claim AS brim"
    )
    for output_col, value_col in (("filled", "capacity"), ("settled", "claim")):
        active_sources = with_preceding_sum(
            active_sources, output_col, value_col, order=["brim", "of"]
        )
    remaining_budget = budget.share * (total_words or 0) - col("filled")
    (water_level,) = active_sources.select(
        F.max(try_divide(remaining_budget, (total_weight or 0) - col("settled")))
    ).first()
    return sources.withColumn(
        "target", least("capacity", col("claim") * (water_level or 0.0))
    )


def _with_training_position(copies: DataFrame) -> DataFrame:
    """Add the scheduled time, ``moment``, by inverting the source's cumulative demand.

    Finds the schedule segment that contains the demand, then solves its quadratic area equation.
    """
    return (
        copies.selectExpr(
            "*", "claim * middle / target AS demand", "size(weights) - 1 AS stretches"
        )
        .selectExpr(
            "*", "size(filter(slice(areas, 2, stretches - 1), a -> a < demand)) AS i"
        )
        .selectExpr(
            "*",
            "(demand - areas[i]) * stretches AS rest",
            "weights[i] AS low",
            "weights[i + 1] - weights[i] AS rise",
        )
        .selectExpr(
            "*", "low + sqrt(greatest(low * low + 2 * rise * rest, 0D)) AS both_ends"
        )
        .selectExpr(
            "*",
            "(i + least(try_divide(2 * rest, both_ends), 1D)) / stretches AS moment",
        )
    )


def curriculum_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the mix and its first position in it."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(docs, assign_schedules_round_robin(docs))
    doc_usage = plan.copies.groupBy("key").agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    return plan.documents.join(doc_usage, "key", "left").selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "first_position",
    )
