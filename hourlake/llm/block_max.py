"""Exact nearest-neighbour search over sparse, non-negative vectors with a block-max inverted index.

Vectors are grouped into blocks by ID. For each term and block, the index stores the postings and
their maximum weight (Ding and Suel, "Faster top-k document retrieval using block-max indexes",
2011). These maxima give an upper bound on the score of any vector in a block, so a search scores
blocks in descending order of that bound and stops once it falls below the current k-th best score.
"""

import numpy as np

# Scores are rounded to this many digits, so that ties do not depend on the order of summation.
_DIGITS = 12


class BlockMaxIndex:
    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_size: int = 64,
    ):
        """Index ``(vector ID, term, weight)`` postings, given as three parallel arrays."""
        order = np.lexsort((vector_ids, terms))
        self._vectors = vector_ids[order]
        self._weights = weights[order]
        terms = terms[order]
        blocks = self._vectors // block_size
        # A run holds the postings of one term in one block.
        run_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._run_bounds = np.append(run_starts, len(terms))
        self._run_terms = terms[run_starts]
        self._run_blocks = blocks[run_starts]
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` vectors with a positive dot product.

        Results are sorted by descending score, with ties broken by ascending vector ID.
        """
        runs, run_counts = _expand_ranges(
            *np.searchsorted(self._run_terms, [terms, terms + 1])
        )
        query_weights = np.repeat(weights, run_counts)
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(
            blocks, query_weights * self._run_maxima[runs]
        ).round(_DIGITS)
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 2
        while len(pending):
            in_batch = np.isin(blocks, pending[:batch_size])
            batch_ids, batch_scores = self._products(
                runs[in_batch], query_weights[in_batch]
            )
            top_ids = np.append(top_ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top]
            scores = scores[top]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return top_ids, scores

    def _products(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings, sizes = _expand_ranges(
            self._run_bounds[runs], self._run_bounds[runs + 1]
        )
        vector_ids, inverse = np.unique(self._vectors[postings], return_inverse=True)
        scores = np.bincount(
            inverse, self._weights[postings] * np.repeat(query_weights, sizes)
        )
        return vector_ids, scores.round(_DIGITS)


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of the ``[start, end)`` ranges and the size of each range."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes), sizes
