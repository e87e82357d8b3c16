"""Detect near-duplicate documents using SimHash and an exact, tiled Hamming distance search.

Flipping a bit changes the popcount by one, so fingerprints within Hamming distance ``radius`` have
popcounts that differ by at most ``radius``. The same bound holds when fingerprints are split into
segments and the per-segment popcount differences are summed. A *cell* holds the distinct
fingerprints with the same segment popcounts and is split into *tiles* of bounded size. Tile pairs
whose popcounts differ by more than the radius are pruned, and the rest are compared exhaustively
with NumPy XOR and popcount. The number of segments grows with the number of fingerprints, which
keeps cells about one tile in size and the cost nearly linear. It does not affect the pairs found.

Edge cases: a null text or one without words has fingerprint zero and is matched like any other.
Every input row produces an output row, including duplicates. A group's id is null only if all of
its doc_ids are null.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, islice, repeat
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_list, count, expr, isnull, struct
from xxhash import xxh64_intdigest

from hourlake.llm.documents import KEY, TEXT, pack_unique_rows, read_documents
from hourlake.llm.skew import salted_left_join
from hourlake.llm.tasks import Batches, map_batches, map_texts
from hourlake.operators.components import connected_components
from hourlake.scratch import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
TILE_ROWS = 1024

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest doc_id in the connected component, and ``is_first`` marks the
    document with that id. Fingerprints are deduplicated before comparison, so a large group of
    exact duplicates costs no more to compare than a single document.
    """
    simhash = map_texts(
        expr(TEXT), partial(_compute_simhashes, shingle_words), pa.int64(), 2**22
    )
    fingerprints = docs.select(expr(KEY).alias("key"), simhash.alias("fingerprint"))
    fingerprints = materialize(fingerprints, "simhash")
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("rank")),
        "distinct",
    )

    edges = materialize(
        find_similar_pairs(deduplicated.select("fingerprint"), radius), "links"
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    members = deduplicated.join(components, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(component, fingerprint) AS component", "rank"
    )
    members = materialize(members, "members")
    representatives = members.groupBy("component").agg(
        F.min("rank")["key"].alias("first")
    )
    labeled = salted_left_join(
        members.drop("rank"), representatives, "component", spread_by="fingerprint"
    )
    return salted_left_join(
        fingerprints, labeled, "fingerprint", spread_by="key"
    ).selectExpr(
        *("key", "key.doc_id", "fingerprint"),
        "first.doc_id AS component_id",
        "key = first AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, choosing the smallest doc_id."""
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    duplicate_keys = groups.filter("NOT is_first").select("key")
    return (
        pack_unique_rows(docs).join(duplicate_keys, "key", "left_anti").select("row.*")
    )


def find_similar_pairs(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return all pairs ``(a, b)`` of ``fingerprint`` values within Hamming distance ``radius``.

    ``fingerprints`` should already be deduplicated and materialized.
    """
    widths = _segment_widths(fingerprints.count(), tile_rows)
    # A cell id is a mixed-radix number whose digits are the segment popcounts.
    strides = list(accumulate((width + 1 for width in widths[:-1]), mul, initial=1))
    cell_id_terms = (
        f"{stride}L * bit_count(shiftrightunsigned(shiftleft(fingerprint, {offset}), {_BITS - width}))"
        for stride, width, offset in zip(strides, widths, accumulate(widths, initial=0))
    )
    cell_assignments = fingerprints.selectExpr(
        "fingerprint", f"{' + '.join(cell_id_terms)} AS cell"
    )
    cells = cell_assignments.groupBy("cell").agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    cells = materialize(cells, "cells")
    tiles = (
        salted_left_join(cell_assignments, cells, "cell", spread_by="fingerprint")
        .groupBy(
            expr("struct(cell, pmod(xxhash64(fingerprint), tiles) AS part) AS tile")
        )
        .agg(collect_list("fingerprint").alias("prints"))
    )
    tiles = materialize(tiles, "tiles")
    tile_pairs = (
        _candidate_tile_pairs(cells, _neighbour_cell_offsets(strides, radius))
        .join(tiles.toDF("left", "left_prints"), "left")
        .join(tiles.toDF("right", "right_prints"), "right")
        .selectExpr("left_prints", "right_prints", "left = right AS same_tile")
    )
    return map_batches(tile_pairs, partial(_compare_tiles, radius), _EDGE_SCHEMA)


def _compute_simhashes(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Compute each text's SimHash: the bits set in over half of its shingles' XXH64 hashes."""
    bits = np.zeros((len(texts), _BITS), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            unpacked = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += unpacked.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
        bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(bits).view(">i8").astype(np.int64))


def _segment_widths(num_fingerprints: int, tile_rows: int) -> list[int]:
    """Return near-equal segment widths in bits.

    Uses the fewest segments for which a random fingerprint's expected cell size is at most half
    a tile.
    """
    for num_segments in range(1, _BITS // 2 + 1):
        widths = [(_BITS + segment) // num_segments for segment in range(num_segments)]
        collision_probability = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        if num_fingerprints * collision_probability <= tile_rows / 2:
            break
    return widths


def _neighbour_cell_offsets(strides: list[int], radius: int) -> list[int]:
    """Return the non-negative cell id offsets reachable with at most ``radius`` bit flips."""
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * stride
            for offset in offsets
            for stride in strides
            for sign in (1, -1)
        }
    return sorted(offset for offset in offsets if offset >= 0)


def _candidate_tile_pairs(cells: DataFrame, offsets: list[int]) -> DataFrame:
    """Return each unordered tile pair ``(left, right)`` that cannot be pruned."""
    explode_tiles_sql = (
        "explode(transform(sequence(0, tiles - 1), part -> struct(cell, part AS part)))"
    )
    return (
        cells.selectExpr(f"{explode_tiles_sql} AS left")
        .selectExpr(
            "left",
            f"explode(array({', '.join(f'{offset}L' for offset in offsets)})) AS step",
        )
        .selectExpr("left", "left.cell + step AS cell")
        .join(cells, "cell")
        .selectExpr("left", f"{explode_tiles_sql} AS right")
        .filter("left <= right")
    )


def _compare_tiles(radius: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_tile, right_tile, same_tile in zip(*batch.columns):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            selection = rows < columns if same_tile.as_py() else slice(None)
            if len(rows[selection]):
                yield pa.record_batch(
                    [left[rows[selection]], right[columns[selection]]], _EDGE_SCHEMA
                )


def simhash_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group id."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
