"""Detect licence texts and notices in documents using the Dice coefficient of word bigrams.

Case, punctuation, comment markers, line breaks and British spellings are normalised away. A licence
is usually a small part of a document, so passages are compared rather than whole texts. A passage
is any run of words that starts and ends with a template bigram and has at most twice as many words
as the template.

For a passage A and a template B, the coefficient is 2|A & B| / (|A| + |B|). It reaches t only if
|A & B| >= |B| t / (2 - t). This bound first prunes templates that share too few bigrams with the
document, then prunes candidate start positions. When matches overlap, the one with the most bigram
evidence is kept. Only the best passage per start position is held at a time, so memory depends only
on text length, even for a file consisting entirely of licences. No shuffle is required; templates
are serialised with the tasks.

Edge cases: null, empty and one-word texts have no matches. Every input row produces one output row,
including duplicates and null ids. Ties are broken by earliest start, then lowest licence id, then
longest match. A template with fewer than two words never matches.
"""

import heapq
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hourlake.llm.documents import DOC_ID, TEXT, read_documents
from hourlake.llm.license_templates import TEMPLATES, Template
from hourlake.llm.tasks import map_texts

THRESHOLD = 0.85

# Treat a version number as a single word.
_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    "https:": "http:",
    "non-commercial": "noncommercial",
}
_EPSILON = 1e-9
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)

_Bigram = tuple[str, str]


class _CompiledTemplate(NamedTuple):
    license: str
    bigrams: frozenset[_Bigram]
    longest_passage: int


class _Match(NamedTuple):
    """A candidate match with word offsets. Sorting puts the best match first.

    ``cost`` decreases as more bigrams match and fewer differ.
    """

    cost: int
    start: int
    license: str
    negated_end: int
    search: int
    dice: float

    @property
    def end(self) -> int:
        return -self.negated_end


class _TemplateSearch(NamedTuple):
    """State for matching one template against one text.

    For each bigram of the text, ``inside`` flags whether it is in the template, and ``previous``
    holds the position of its previous occurrence in the text, or -1.
    """

    number: int
    template: _CompiledTemplate
    inside: np.ndarray
    previous: np.ndarray
    threshold: float

    def beginnings(self, max_size_ratio: float) -> list[int]:
        """Return start positions followed by enough template bigrams to allow a match."""
        positions = np.flatnonzero(self.inside)
        window_ends = np.searchsorted(
            positions, positions + self.template.longest_passage
        )
        hit_counts = window_ends - np.arange(len(positions))
        return positions[
            hit_counts * max_size_ratio >= len(self.template.bigrams)
        ].tolist()

    def best_passage(self, start: int, end: int) -> _Match | None:
        """Return the best match starting at word ``start`` and ending before ``end``, or None."""
        window = slice(
            start, max(min(end - 1, start + self.template.longest_passage), start)
        )
        is_new = self.previous[window] < start
        in_template = self.inside[window]
        overlaps = (is_new & in_template).cumsum()
        sizes = is_new.cumsum() + len(self.template.bigrams)
        dice = 2 * overlaps / sizes
        costs = sizes - 3 * overlaps
        ends_desc = np.flatnonzero(in_template & (dice >= self.threshold))[::-1]
        if not len(ends_desc):
            return None
        best_idx = int(ends_desc[costs[ends_desc].argmin()])
        license_id = self.template.license
        end = start + best_idx + 2
        return _Match(
            int(costs[best_idx]),
            start,
            license_id,
            -end,
            self.number,
            float(dice[best_idx]),
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each document's ``doc_id``, sorted distinct ``licenses``, and ``matches``.

    A match has ``license``, ``dice``, ``start`` and ``end`` (0-based code points, end exclusive).
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    matcher = _Matcher(templates, threshold)
    matches = map_texts(expr(TEXT), matcher.match_all, pa.list_(_MATCH_TYPE), 2**22)
    return docs.select(
        expr(DOC_ID).alias("doc_id"), matches.alias("matches")
    ).selectExpr(
        "doc_id", "sort_array(array_distinct(matches.license)) AS licenses", "matches"
    )


class _Matcher:
    def __init__(self, templates: Sequence[Template], threshold: float):
        compiled = (
            _CompiledTemplate(
                license_id, frozenset(pairwise(words)), 2 * len(words) - 1
            )
            for license_id, text in templates
            if len(words := _tokenize_words(text)) > 1
        )
        self._templates = sorted(compiled, key=lambda template: len(template.bigrams))
        self._sizes = [len(template.bigrams) for template in self._templates]
        self._known = frozenset().union(
            *(template.bigrams for template in self._templates)
        )
        self._threshold = threshold - _EPSILON
        # Maximum ratio of either set's size to the intersection size for two sets to match.
        self._slack = (2 - self._threshold) / self._threshold

    def match_all(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._match(text) for text in texts.to_pylist()], pa.list_(_MATCH_TYPE)
        )

    def _match(self, text: str) -> list[tuple[str, float, int, int]]:
        words = _tokenize_words(text)
        shared_bigrams = self._known.intersection(pairwise(words))
        eligible_templates = self._templates[
            : bisect_right(self._sizes, len(shared_bigrams) * self._slack)
        ]
        candidates = [
            template
            for template in eligible_templates
            if len(template.bigrams)
            <= len(template.bigrams & shared_bigrams) * self._slack
        ]
        if not candidates:
            return []

        positions = defaultdict(list)
        prev_positions = np.empty(len(words) - 1, np.int64)
        last_seen = {}
        for pos, bigram in enumerate(pairwise(words)):
            prev_positions[pos], last_seen[bigram] = last_seen.get(bigram, -1), pos
            if bigram in shared_bigrams:
                positions[bigram].append(pos)
        searches = []
        for search_idx, template in enumerate(candidates):
            in_template = np.zeros(len(prev_positions), bool)
            in_template[
                [
                    pos
                    for pair in template.bigrams & shared_bigrams
                    for pos in positions[pair]
                ]
            ] = True
            searches.append(
                _TemplateSearch(
                    search_idx, template, in_template, prev_positions, self._threshold
                )
            )

        matches = sorted(
            self._best_apart(searches, len(words)), key=lambda match: match.start
        )
        spans = (
            [word.span() for word in _WORD.finditer(_normalise_text(text))]
            if matches
            else []
        )
        return [
            (match.license, match.dice, spans[match.start][0], spans[match.end - 1][1])
            for match in matches
        ]

    def _best_apart(
        self, searches: list[_TemplateSearch], num_words: int
    ) -> Iterator[_Match]:
        """Greedily select non-overlapping matches, best first.

        If a candidate extends into a selected match, retry its search up to the overlap.
        """
        heap = [
            match
            for search in searches
            for start in search.beginnings(self._slack)
            if (match := search.best_passage(start, num_words))
        ]
        heapq.heapify(heap)
        covered = bytearray(num_words)
        while heap:
            match = heapq.heappop(heap)
            overlap_start = covered.find(1, match.start, match.end)
            if overlap_start < 0:
                covered[match.start : match.end] = b"\x01" * (match.end - match.start)
                yield match
            elif overlap_start > match.start:
                if shorter_match := searches[match.search].best_passage(
                    match.start, overlap_start
                ):
                    heapq.heappush(heap, shorter_match)


def _tokenize_words(text: str) -> list[str]:
    return _WORD.findall(_normalise_text(text))


def _normalise_text(text: str) -> str:
    """Normalise case and spelling, preserving length so that offsets remain valid.

    Dotted capital I is replaced first, as it is the only character that expands when lowercased.
    """
    text = text.replace("İ", "i").lower()
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        text = text.replace(variant, canonical.rjust(len(variant)))
    return text


def license_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, highest Dice coefficient and match spans."""
    spans_sql = "transform(matches, m -> concat_ws(':', m.license, m.start, m.end))"
    return scan_licenses(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "array_join(licenses, ',') AS licenses",
        "array_max(matches.dice) AS best_dice",
        f"array_join({spans_sql}, ',') AS spans",
    )
