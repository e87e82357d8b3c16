"""Test that parsing matches a reference and phrase signatures are position-independent."""

import random
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from hourlake.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint,
    fingerprint_documents,
    estimate_jaccard,
    phrase_signatures,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, make_text


def mix_bits(value):
    value %= 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def compute_reference_root(text):
    """Compute the root hash of a single text without vectorization."""
    symbols = [ord(character) + 1 for character in text or ""]
    while symbols:
        runs = [(symbol, len(list(run))) for symbol, run in groupby(symbols)]
        labels = symbols = [
            mix_bits(mix_bits(symbol) + n) if n > 1 else symbol for symbol, n in runs
        ]
        for _ in range(4):
            diffs = [1, *(a ^ b for a, b in zip(labels, labels[1:]))]
            bits = [(diff & -diff).bit_length() - 1 for diff in diffs]
            labels = [2 * bit + (label >> bit & 1) for bit, label in zip(bits, labels)]
        local_maxima = [
            i
            for i in range(1, len(symbols) - 1)
            if labels[i - 1] < labels[i] > labels[i + 1]
        ]
        symbols = [
            mix_bits(
                sum(
                    symbol * (mix_bits(i) | 1)
                    for i, symbol in enumerate(symbols[start:end], 1)
                )
            )
            for start, end in zip([0, *local_maxima], [*local_maxima, len(symbols)])
        ]
        if len(symbols) == 1:
            return symbols[0]
    return 0


def test_root_hashes_match_reference_parser(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab😀", k=length)) for length in range(120)]
    rows = [*enumerate([*texts, "a" * 5000, "ab" * 5000]), *make_edge_case_rows()]
    fingerprints_df = fingerprint_documents(documents(spark, rows))
    actual = fingerprints_df.select(
        "doc_id", fingerprint_to_hex(col("fingerprint")).substr(1, 16)
    ).collect()
    assert_same_rows(
        actual, [(row[0], f"{compute_reference_root(row[1]):016x}") for row in rows]
    )


def test_interior_phrase_signatures_are_independent_of_offset(spark):
    passage = make_text("passage", 600)
    texts = [
        make_text(n, 40)[: 7 * n] + passage + make_text(-n - 1, n) for n in range(12)
    ]
    interior_phrases = defaultdict(set)
    substrings_by_signature = defaultdict(set)
    covered_chars = defaultdict(int)
    for row in phrase_signatures(
        documents(spark, list(enumerate(texts))), min_level=1
    ).collect():
        substrings_by_signature[row.name].add(texts[row.doc_id][row.start : row.end])
        covered_chars[row.doc_id, row.level] += row.end - row.start
        start = row.start - texts[row.doc_id].index(passage)
        if row.level <= 3 and 300 <= start <= len(passage) - 300:
            interior_phrases[row.doc_id].add((row.level, start, row.name))
    assert all(
        phrases == interior_phrases[0] and len(phrases) > 1000
        for phrases in interior_phrases.values()
    )
    assert all(len(substrings) == 1 for substrings in substrings_by_signature.values())
    assert all(
        length == len(texts[doc_id]) for (doc_id, _), length in covered_chars.items()
    )


def test_jaccard_estimate_reflects_text_overlap(spark):
    text_a, text_b, text_c = (
        make_text(seed, 1000, vocabulary=10**9) for seed in range(3)
    )
    pairs = [
        (text_a, text_a),
        (text_a, f"x{text_a}"),
        (text_a + text_b, text_c + text_a),
        (text_a, text_b),
    ]
    pairs += [("", None), ("", "a")]
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    fingerprints_df = pairs_df.select(
        *(fingerprint(col(column)).alias(column) for column in "ab")
    )
    similarities = [
        row[0]
        for row in fingerprints_df.select(
            estimate_jaccard(col("a"), col("b"))
        ).collect()
    ]
    assert similarities == pytest.approx([1, 1, 1 / 3, 0, 1, 0], abs=0.15)
    assert (similarities[0], similarities[4], similarities[5]) == (1, 1, 0)


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(documents(spark, [])).isEmpty()
    assert phrase_signatures(
        documents(spark, [(1, None), (2, "")]), min_level=1
    ).isEmpty()
