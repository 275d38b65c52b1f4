"""Exact top-k inner products with a block-max inverted index (Ding and Suel, "Faster top-k document retrieval")."""

import numpy as np

from barflow.llm.tasks import concat_ranges

BLOCK_SIZE = 32

SparseVector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Inverted index over sparse vectors, each given as ascending term ids and their positive weights.

    Consecutive vectors are grouped into blocks. Each posting list is split into one run per block, and each run stores
    its maximum weight. This gives an upper bound on a query's score in each block, so blocks that cannot reach the
    top k are pruned. The bound is tighter when the vectors in a block are similar.
    """

    def __init__(self, vectors: list[SparseVector], n_terms: int):
        self._size = len(vectors)
        self._n_blocks = -(-len(vectors) // BLOCK_SIZE)
        terms = np.concatenate(
            [np.zeros(0, np.int64), *(terms for terms, _ in vectors)]
        )
        order = np.argsort(terms, kind="stable")
        self._owners = np.repeat(
            np.arange(len(vectors)), [len(terms) for terms, _ in vectors]
        )[order]
        self._weights = np.concatenate(
            [np.zeros(0), *(weights for _, weights in vectors)]
        )[order]

        run_keys, run_starts = np.unique(
            terms[order] * self._n_blocks + self._owners // BLOCK_SIZE,
            return_index=True,
        )
        self._run_offsets = np.append(run_starts, len(terms))
        self._run_blocks = self._owners[run_starts] // BLOCK_SIZE
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)
        self._term_offsets = np.searchsorted(
            run_keys, np.arange(n_terms + 1) * self._n_blocks
        )

    def search(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top k vectors by positive inner product. Ties go to the lower index."""
        terms, weights = query
        starts = self._term_offsets[terms]
        ends = self._term_offsets[terms + 1]
        runs = concat_ranges(starts, ends)
        run_weights = np.repeat(weights, ends - starts)
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(
            blocks, run_weights * self._run_maxima[runs], self._n_blocks
        )

        top_k = np.zeros(0, np.int64)
        scores = np.zeros(self._size)
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        batch_size = 2
        while len(pending_blocks):
            block_mask = np.zeros(self._n_blocks, bool)
            block_mask[pending_blocks[:batch_size]] = True
            scores += self._score(
                runs[block_mask[blocks]], run_weights[block_mask[blocks]]
            )
            candidates = np.flatnonzero(
                scores >= scores[top_k[-1]] if len(top_k) == k else scores
            )
            top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_k) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[top_k[-1]]
                ]
        return top_k, scores[top_k]

    def _score(self, runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        starts = self._run_offsets[runs]
        ends = self._run_offsets[runs + 1]
        postings = concat_ranges(starts, ends)
        products = self._weights[postings] * np.repeat(weights, ends - starts)
        return np.bincount(self._owners[postings], products, self._size)
