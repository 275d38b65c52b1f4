"""Apply BPE merges to words using a segment tree over the ranks of adjacent pairs.

Leaf p of a word's tree stores rank * width + p for the pair that starts at p, and each internal node stores the minimum
of its children. The root is therefore the leftmost pair with the lowest rank. A merge updates three leaves (its own and
its two neighbours') in O(log n) each, so a word of n bytes takes O(n log n) time in the worst case.
"""

import numpy as np
import pandas as pd

from barflow.llm.tasks import lengths_to_offsets, concat_ranges

# Sentinel for an empty position: padding past the end of the word, or a symbol merged into its left neighbour.
_GAP = -1
_LEAVES_PER_BATCH = 1 << 16

# Below this many words, the overhead of vectorized operations outweighs the speedup.
_MIN_VECTORIZED_WORDS = 16


class Merges:
    """A vocabulary's BPE merge rules, given in rank order as (left id, right id, merged id)."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self._no_rank = len(merges)
        self._results = np.array([merged for _, _, merged in merges], np.int64)
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._pairs = pd.Index(np.fromiter(self._rank_of, np.int64))
        self._pair_ranks = np.array([*self._rank_of.values(), self._no_rank])

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply the merges to concatenated words of the given `lengths` and return their concatenated token ids."""
        symbols = symbols.astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        widths = 1 << np.ceil(np.log2(lengths)).astype(np.int64)
        for width in np.unique(widths[widths > 1]).tolist():
            words = np.flatnonzero(widths == width)
            for batch in np.array_split(
                words, min(len(words), 1 + len(words) * width // _LEAVES_PER_BATCH)
            ):
                positions = concat_ranges(offsets[batch], offsets[batch + 1])
                rows = np.full((len(batch), width + 1), _GAP)
                symbol_mask = np.arange(width + 1) < lengths[batch, None]
                rows[symbol_mask] = symbols[positions]
                if len(rows) >= _MIN_VECTORIZED_WORDS:
                    self._merge_in_step(rows, width)
                else:
                    rows = np.array([self._merge_one(row, width) for row in rows])
                symbols[positions] = rows[symbol_mask]
        return symbols[symbols != _GAP].astype(np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer((left << 32 | right).ravel())
        ].reshape(left.shape)

    def _trees(self, rows: np.ndarray, width: int) -> np.ndarray:
        """Build one segment tree per row: root at 1, children of n at 2n and 2n + 1, leaves starting at `width`."""
        levels = [self._ranks(rows[:, :-1], rows[:, 1:]) * width + np.arange(width)]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        return np.hstack([levels[0], *levels])

    def _merge_one(self, row: np.ndarray, width: int) -> np.ndarray:
        """Apply merges to one word in place. The row's trailing `_GAP` also acts as the first symbol's predecessor."""
        tree = memoryview(self._trees(row[None], width)[0])
        symbols = memoryview(row)
        pred = memoryview(np.arange(-1, width))
        succ = memoryview(np.arange(1, width + 2))

        def update_leaf(pos: int) -> None:
            node = width + pos
            tree[node] = (
                self._rank_of.get(
                    symbols[pos] << 32 | symbols[succ[pos]], self._no_rank
                )
                * width
                + pos
            )
            while node > 1 and tree[node >> 1] != (
                min_value := min(tree[node], tree[node ^ 1])
            ):
                node >>= 1
                tree[node] = min_value

        while tree[1] < self._no_rank * width:
            rank, left = divmod(tree[1], width)
            right = succ[left]
            symbols[left], symbols[right] = self._results[rank], _GAP
            succ[left], pred[succ[right]] = succ[right], left
            for pos in (max(pred[left], 0), left, right):
                update_leaf(pos)
        return row

    def _merge_in_step(self, rows: np.ndarray, width: int) -> None:
        """Vectorized `_merge_one`: each iteration applies the next merge to every word that still has one."""
        trees = self._trees(rows, width).ravel()
        symbols = rows.ravel()
        pred = np.tile(np.arange(-1, width), len(rows))
        succ = np.tile(np.arange(1, width + 2), len(rows))
        active_words = np.arange(len(rows))
        while len(
            active_words := active_words[
                trees[active_words * 2 * width + 1] < self._no_rank * width
            ]
        ):
            tree_start = active_words * 2 * width
            row_start = active_words * (width + 1)
            rank, left = np.divmod(trees[tree_start + 1], width)
            right = succ[row_start + left]
            symbols[row_start + left], symbols[row_start + right] = (
                self._results[rank],
                _GAP,
            )
            succ[row_start + left], pred[row_start + succ[row_start + right]] = (
                succ[row_start + right],
                left,
            )
            for pos in (np.maximum(pred[row_start + left], 0), left, right):
                node = width + pos
                mins = (
                    self._ranks(
                        symbols[row_start + pos],
                        symbols[row_start + succ[row_start + pos]],
                    )
                    * width
                    + pos
                )
                trees[tree_start + node] = mins
                for _ in range(width.bit_length() - 1):
                    np.minimum(mins, trees[tree_start + (node ^ 1)], out=mins)
                    node >>= 1
                    trees[tree_start + node] = mins
