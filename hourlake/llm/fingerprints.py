"""Compute document fingerprints using locally consistent parsing.

A text's code points are split into short phrases and each phrase is hashed. The hashes are then
split and hashed in turn until one is left. Phrase boundaries are chosen by deterministic coin
tossing (Cole and Vishkin, 1986; Sahinalp and Vishkin, 1994), which depends on only a few
neighbours. Equal substrings are therefore parsed identically at any offset, except near their ends,
and an edit changes only a few hashes on each level.

A *fingerprint* consists of the ``root`` hash, which identifies the whole text, and a ``sample`` of
the smallest hashes from ``min_level`` up (a bottom-k sketch), used to estimate Jaccard similarity.
A phrase on level n has about 3 ** n code points. No shuffle is required, and a task needs about 60
bytes per code point of its longest text.

Edge cases: null and empty texts have root 0, an empty sample and no phrases; any two of them have
similarity 1. Comparison is exact, including case and whitespace. Every input row is fingerprinted
independently, including duplicates and null ids.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
)

from hourlake.llm.documents import DOC_ID, TEXT
from hourlake.llm.tasks import (
    Batches,
    slice_by_size,
    map_batches,
    map_texts,
    splitmix64,
)

SAMPLE_SIZE = 64
MIN_LEVEL = 2

# Parse texts in chunks small enough for their arrays to fit in the CPU cache.
_CHUNK_BYTES = 2**16
# Four rounds reduce 64-bit hashes to six labels, which limits a phrase to 12 symbols.
_COIN_TOSS_ROUNDS = 4
_POSITION_MULTIPLIERS = splitmix64(np.arange(1, 17, dtype=np.uint64)) | np.uint64(1)

_FINGERPRINT_TYPE = pa.struct({"root": pa.int64(), "sample": pa.list_(pa.int32())})
_PHRASE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "level": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "name": pa.int64(),
    }
)


class _Level(NamedTuple):
    """The phrases of several texts on one parse level.

    ``names`` holds the phrase hashes. ``opens`` flags the first phrase of each text and has a
    trailing end sentinel.
    """

    number: int
    names: np.ndarray
    starts: np.ndarray
    opens: np.ndarray

    @property
    def is_root(self) -> np.ndarray:
        return self.opens[:-1] & self.opens[1:]

    def joined_at(self, bounds: np.ndarray, hashes: np.ndarray) -> "_Level":
        return _Level(self.number, hashes, self.starts[bounds[:-1]], self.opens[bounds])


def fingerprint_documents(
    docs: DataFrame, sample_size: int = SAMPLE_SIZE, min_level: int = MIN_LEVEL
) -> DataFrame:
    """Return each document's ``doc_id`` and ``fingerprint``."""
    fingerprint_col = fingerprint(expr(TEXT), sample_size, min_level)
    return docs.select(
        expr(DOC_ID).alias("doc_id"), fingerprint_col.alias("fingerprint")
    )


def fingerprint(
    text: Column, sample_size: int = SAMPLE_SIZE, min_level: int = MIN_LEVEL
) -> Column:
    """Compute the fingerprint struct ``(root, sample)`` of a text column."""
    sketch_fn = partial(_compute_sketches, sample_size, min_level)
    return map_texts(
        coalesce(text, lit("")), sketch_fn, _FINGERPRINT_TYPE, _CHUNK_BYTES
    )


def estimate_jaccard(
    left: Column, right: Column, sample_size: int = SAMPLE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrases from their fingerprints."""
    union_sample = F.slice(
        sort_array(array_union(left["sample"], right["sample"])), 1, sample_size
    )
    intersection = array_intersect(
        array_intersect(left["sample"], right["sample"]), union_sample
    )
    return coalesce(try_divide(size(intersection), size(union_sample)), lit(1.0))


def fingerprint_to_hex(fingerprint_col: Column) -> Column:
    """Encode a fingerprint as hex: 16 digits for the root and 8 for each sampled hash."""
    sample_hex = array_join(
        transform(fingerprint_col["sample"], lambda h: lpad(F.hex(h), 8, "0")), ""
    )
    return lower(concat(lpad(F.hex(fingerprint_col["root"]), 16, "0"), sample_hex))


def phrase_signatures(docs: DataFrame, min_level: int = 4) -> DataFrame:
    """Return one row per phrase from ``min_level`` up: ``doc_id, level, start, end, name``.

    Offsets are in code points, end exclusive. ``name`` is the phrase hash. Rows with the same hash
    cover identical text, so grouping by ``name`` finds the passages that documents share.
    """

    def extract_phrases(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _CHUNK_BYTES
            ):
                bounds, levels = _parse_phrases(batch["text"][chunk])
                for level in levels[max(min_level - 1, 0) :]:
                    text_indices = _find_text_indices(bounds, level.starts)
                    ends = np.where(
                        level.opens[1:],
                        bounds[text_indices + 1],
                        np.roll(level.starts, -1),
                    )
                    columns = [
                        batch["doc_id"][chunk].take(text_indices),
                        np.full(len(text_indices), level.number, np.int32),
                        level.starts - bounds[text_indices],
                        ends - bounds[text_indices],
                        level.names.view(np.int64),
                    ]
                    yield pa.record_batch(columns, _PHRASE_SCHEMA)

    texts = docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT} AS text")
    return map_batches(texts, extract_phrases, _PHRASE_SCHEMA)


def _compute_sketches(sample_size: int, min_level: int, texts: pa.Array) -> pa.Array:
    bounds, levels = _parse_phrases(texts)
    roots = np.zeros(len(texts), np.uint64)
    packed_keys = [np.empty(0, np.int64)]
    for level in levels:
        roots[_find_text_indices(bounds, level.starts[level.is_root])] = level.names[
            level.is_root
        ]
        selector = slice(None) if level.number >= min_level else level.is_root
        truncated_hashes = (level.names[selector] >> 33).view(np.int64)
        packed_keys.append(
            _find_text_indices(bounds, level.starts[selector]) << 32 | truncated_hashes
        )

    sorted_keys = np.sort(np.concatenate(packed_keys))
    unique_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) != 0]
    boundary_keys = np.arange(len(texts) + 1) << 32
    ranks = (
        np.arange(len(unique_keys))
        - np.searchsorted(unique_keys, boundary_keys)[unique_keys >> 32]
    )
    sampled_keys = unique_keys[ranks < sample_size]
    offsets = np.searchsorted(sampled_keys, boundary_keys).astype(np.int32)
    samples = pa.ListArray.from_arrays(offsets, sampled_keys.astype(np.int32))
    return pa.StructArray.from_arrays(
        [roots.view(np.int64), samples], fields=list(_FINGERPRINT_TYPE)
    )


def _parse_phrases(texts: pa.Array) -> tuple[np.ndarray, list[_Level]]:
    """Return the boundary offsets of the concatenated texts and their phrases from level 1 up."""
    bounds = np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy(), dtype=np.int64))
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    symbols = code_points.astype(np.uint64) + np.uint64(1)
    starts = np.arange(len(code_points))
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[bounds] = True

    levels = []
    for level_number in count(1):
        if not len(symbols):
            return bounds, levels
        level = _merge_into_phrases(
            _collapse_runs(_Level(level_number, symbols, starts, is_text_start))
        )
        levels.append(level)
        _, symbols, starts, is_text_start = level
        if not (unfinished := ~level.is_root).all():
            symbols = symbols[unfinished]
            starts = starts[unfinished]
            is_text_start = is_text_start[np.append(unfinished, True)]


def _collapse_runs(level: _Level) -> _Level:
    """Collapse each run of equal symbols into one, as coin tossing needs neighbours to differ."""
    is_run_start = level.opens.copy()
    is_run_start[1:-1] |= level.names[1:] != level.names[:-1]
    bounds = np.flatnonzero(is_run_start)
    symbols = level.names[bounds[:-1]]
    run_lengths = np.diff(bounds)
    runs = np.flatnonzero(run_lengths > 1)
    symbols[runs] = splitmix64(
        splitmix64(symbols[runs]) + run_lengths[runs].view(np.uint64)
    )
    return level.joined_at(bounds, symbols)


def _merge_into_phrases(level: _Level) -> _Level:
    """Merge symbols into phrases, splitting at text starts and at local maxima of the labels."""
    labels = level.names
    text_starts = np.flatnonzero(level.opens[:-1])
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _coin_toss_relabel(labels, text_starts)
    is_phrase_start = level.opens.copy()
    is_phrase_start[1:-2] |= (
        (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~level.opens[2:-1]
    )
    bounds = np.flatnonzero(is_phrase_start)
    positions = np.arange(len(labels)) - np.repeat(bounds[:-1], np.diff(bounds))
    prefix_sums = np.cumsum(level.names * _POSITION_MULTIPLIERS[positions])[
        bounds[1:] - 1
    ]
    return level.joined_at(
        bounds, splitmix64(np.diff(prefix_sums, prepend=np.uint64(0)))
    )


def _coin_toss_relabel(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel by the index and value of the lowest bit that differs from the left neighbour.

    Adjacent labels remain distinct, and the label range shrinks to about its logarithm.
    """
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)


def _find_text_indices(bounds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, starts, side="right") - 1
