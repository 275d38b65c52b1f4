"""NumPy kernels for the subspace join: rotation and quantization, grid partitioning, and pair matching within a tile.

Unit vectors with a cosine similarity of at least c are within a squared distance of 2 - 2c. When their coordinates are
split into blocks, at least one block must be within its proportional share of that distance budget. A random rotation
is applied first to spread the variance evenly, so that no block matches most pairs.

The rotated coordinates are quantized to integers, and the budget is widened by the worst-case rounding error. Block
distances are then exact, so all tasks agree on the first block in which a pair matches, and only that block emits it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from barflow.llm.tasks import concat_ranges

# L2 norm of a quantized vector. Keeps inner products below 2^24, up to which float32 represents integers exactly.
_QUANTIZATION_SCALE = 1024

# Each vector is shuffled once per block, so high-dimensional vectors get wider blocks rather than more of them.
_MAX_BLOCKS = 16
_MAX_ROTATION_DIMS = 512
_LEAF_ROWS = 128
_PROBES_PER_BATCH = 8192


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two to avoid overflow and underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def rotation(dimensions: int) -> np.ndarray:
    """Return a random orthogonal matrix, seeded so that it is identical in every task."""
    q, r = np.linalg.qr(
        np.random.RandomState(dimensions).standard_normal((dimensions, dimensions))
    )
    return q * np.sign(np.diag(r))


def quantize_vectors(
    vectors: np.ndarray, get_rotation: Callable[[int], np.ndarray] = rotation
) -> np.ndarray:
    """Rotate, normalize and quantize vectors. Very long ones are rotated in chunks, which also preserves distances."""
    vectors = rescale_vectors(vectors)
    chunks = np.array_split(vectors, -(-vectors.shape[1] // _MAX_ROTATION_DIMS), axis=1)
    rotated = np.hstack([chunk @ get_rotation(chunk.shape[1]) for chunk in chunks])
    return np.rint(
        rotated * (_QUANTIZATION_SCALE / np.linalg.norm(vectors, axis=1, keepdims=True))
    ).astype(np.int16)


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _inner_products(
    left: np.ndarray,
    right: np.ndarray,
    subset: np.ndarray,
    i: np.ndarray,
    j: np.ndarray,
) -> np.ndarray:
    """Return inner products of left[i] and right[subset][j]. For many pairs, a matmul is faster than gathering rows."""
    if len(i) > 4 * len(subset):
        return (left @ right.take(subset, axis=0).T)[i, j]
    return np.einsum("ij,ij->i", left.take(i, axis=0), right.take(subset[j], axis=0))


def _split_into_leaves(codes: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Partition rows into k-d tree leaves by recursively splitting at the median of the highest-variance axis."""
    if len(rows) > _LEAF_ROWS:
        order = np.argsort(codes[rows, codes[rows].var(axis=0).argmax()])
        for half in np.array_split(rows[order], 2):
            yield from _split_into_leaves(codes, half)
    elif len(rows):
        yield rows


def _range_join(
    left: np.ndarray, right: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Range-join two sets of block codes. Yield (left rows, right rows, i, j), with matches indexed into those rows."""
    # With this extra column, one matmul gives x.y - |y|^2/2, and the range check reduces to a per-row threshold.
    augmented = np.column_stack([right, -_squared_norms(right) / 2])
    right_t = np.ascontiguousarray(right.T)
    for leaf in _split_into_leaves(left, np.arange(len(left))):
        codes = left[leaf]
        gaps = right_t - np.minimum(
            np.maximum(right_t, codes.min(axis=0)[:, None]), codes.max(axis=0)[:, None]
        )
        candidates = np.flatnonzero(np.einsum("ij,ij->j", gaps, gaps) <= budget)
        for start in range(0, len(candidates), _PROBES_PER_BATCH):
            probes = candidates[start : start + _PROBES_PER_BATCH]
            scores = (
                np.column_stack([codes, np.ones(len(codes), codes.dtype)])
                @ augmented.take(probes, axis=0).T
            )
            in_range = scores >= ((_squared_norms(codes) - budget) / 2)[:, None]
            yield leaf, probes, *np.divmod(np.flatnonzero(in_range), len(probes))


@dataclass(frozen=True)
class Points:
    """Rows of a tile: their indices in it (`at`), their quantized codes as floats, and their rescaled vectors."""

    at: np.ndarray
    codes: np.ndarray
    vectors: np.ndarray

    def __getitem__(self, rows) -> "Points":
        return Points(self.at[rows], self.codes[rows], self.vectors[rows])


@dataclass(frozen=True)
class Subspaces:
    """A vector space split into blocks of `width` or more coordinates, each with a share of the distance budget."""

    dimensions: int
    width: int
    min_cosine: float

    @property
    def blocks(self) -> list[slice]:
        width = max(self.width, -(-self.dimensions // _MAX_BLOCKS))
        return [
            slice(start, min(start + width, self.dimensions))
            for start in range(0, self.dimensions, width)
        ]

    def budget(self, block: slice) -> int:
        radius = _QUANTIZATION_SCALE * np.sqrt(2 - 2 * self.min_cosine) + np.sqrt(
            self.dimensions
        )
        return int(np.ceil(radius**2 * (block.stop - block.start) / self.dimensions))

    def cells(
        self, codes: np.ndarray, block: slice, halvings: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, cell, is_home) for each row's home cell and the higher-numbered cells within its search radius.

        The grid has 2^halvings cells, split at the coordinate quantiles of a random direction. For a nearby pair, the
        row in the lower-numbered cell is replicated to the other row's cell, so the pair is compared exactly once.
        """
        codes = codes[:, block].astype(np.float64)
        rows, sq_dists = np.arange(len(codes)), np.zeros(len(codes))
        cells, home_cells = np.zeros_like(rows), np.zeros_like(rows)
        normal = NormalDist(0, _QUANTIZATION_SCALE / np.sqrt(self.dimensions))
        for axis, values in enumerate(codes.T[:halvings]):
            n_bins = 2 ** len(range(axis, halvings, codes.shape[1]))
            edges = np.array(
                [
                    -np.inf,
                    *(round(normal.inv_cdf(k / n_bins)) for k in range(1, n_bins)),
                    np.inf,
                ]
            )
            home_cells = (
                home_cells * n_bins + np.searchsorted(edges, values, "right") - 1
            )

            radius = np.floor(np.sqrt(self.budget(block) - sq_dists))
            starts = np.searchsorted(edges, values[rows] - radius, "right") - 1
            ends = np.searchsorted(edges, values[rows] + radius, "right")
            bin_ids = concat_ranges(starts, ends)
            rows, cells, sq_dists = (
                np.repeat(column, ends - starts) for column in (rows, cells, sq_dists)
            )
            sq_dists += (
                values[rows] - np.clip(values[rows], edges[bin_ids], edges[bin_ids + 1])
            ) ** 2
            cells = cells * n_bins + bin_ids
        mask = cells >= home_cells[rows]
        return rows[mask], cells[mask], (cells == home_cells[rows])[mask]

    def links(
        self, left: Points, right: Points, block_index: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield tile indices of the pairs that meet `min_cosine` and match in this block but in no earlier one."""
        *prev_blocks, block = self.blocks[: block_index + 1]
        right_codes = [
            np.ascontiguousarray(right.codes[:, prev]) for prev in prev_blocks
        ]
        code_sq_norms = [_squared_norms(codes) for codes in right_codes]
        right_sq_norms = _squared_norms(right.vectors)
        for leaf, probes, i, j in _range_join(
            left.codes[:, block], right.codes[:, block], self.budget(block)
        ):
            leaf_points = left[leaf]
            norms = np.sqrt(
                _squared_norms(leaf_points.vectors)[i] * right_sq_norms[probes[j]]
            )
            is_similar = (
                _inner_products(leaf_points.vectors, right.vectors, probes, i, j)
                / norms
                >= self.min_cosine
            )
            i, j = i[is_similar], j[is_similar]
            for prev, rhs, sq_norms in (
                zip(prev_blocks, right_codes, code_sq_norms) if len(i) else ()
            ):
                lhs = leaf_points.codes[:, prev]
                sq_dists = (
                    _squared_norms(lhs)[i]
                    + sq_norms[probes[j]]
                    - 2 * _inner_products(lhs, rhs, probes, i, j)
                )
                i = i[sq_dists > self.budget(prev)]
                j = j[sq_dists > self.budget(prev)]
            yield leaf_points.at[i], right.at[probes[j]]


def union_sets(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Union-find: merge the sets of all pairs (i, j) in place. `roots` maps each index to the smallest in its set."""
    while (disjoint := roots[i] != roots[j]).any():
        i, j = roots[i[disjoint]], roots[j[disjoint]]
        np.minimum.at(roots, np.maximum(i, j), np.minimum(i, j))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
