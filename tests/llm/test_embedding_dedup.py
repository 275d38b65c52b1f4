import math

import numpy as np
import pytest

from barflow.llm.embedding_dedup import find_near_duplicate_vectors
from barflow.llm.subspaces import Subspaces, quantize_vectors
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import collect_sorted_tuples


def embeddings(spark, rows, element_type: str = "float"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def make_clustered_embeddings(n: int, dimensions: int) -> np.ndarray:
    """Generate clusters with cosine similarities on both sides of 0.9, one dense cluster, and exact duplicates."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.standard_normal((20, dimensions))[rng.integers(0, 20, n)]
    vectors = (centroids + 0.35 * rng.standard_normal((n, dimensions))) * rng.uniform(
        0.1, 9, (n, 1)
    )
    vectors[::3] = vectors[0] + 1e-3 * rng.standard_normal(vectors[::3].shape)
    vectors[1::20] = vectors[1]
    return vectors.astype(np.float32).astype(float)


@pytest.mark.parametrize(
    "dimensions, settings", [(64, {}), (64, {"cell_rows": 24}), (11, {"cell_rows": 2})]
)
def test_edge_counts_and_components_match_brute_force(spark, dimensions, settings):
    vectors = make_clustered_embeddings(300, dimensions)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), zip(*np.nonzero(adjacency))
    )
    result_df = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors.tolist())), **settings
    )
    assert collect_sorted_tuples(result_df, *result_df.columns) == [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def test_high_similarity_threshold_probes_few_cells():
    subspaces = Subspaces(64, 8, min_cosine=0.999)
    codes = quantize_vectors(np.random.default_rng(0).standard_normal((500, 64)))
    row_indices, _, is_home_cell = subspaces.cells(
        codes, subspaces.blocks[0], halvings=12
    )
    assert is_home_cell.sum() == 500
    assert len(row_indices) < 4 * 500


def test_edge_case_rows(spark, either_join):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [3.0, None, 0.0],
        [3.0, math.nan, 0.0],
        [math.inf, 1.0, 0.0],
    ]
    rows = list(enumerate(invalid_vectors * 2, 20))
    # The cosine similarity of vectors 1 and 2 is exactly 0.9.
    rows += [
        (1, [3.0, 1.0, 0.0]),
        (2, [3.0, 0.0, 1.0]),
        (2, [3.0, 0.0, 1.0]),
        (None, [3.0, 1.0, 0.0]),
    ]
    rows += [(3, [3.0, 1.0]), (4, [-1e300, 0.0, 1e300]), (5, [-1e-300, 0.0, 1e-300])]
    rows += [(6, [1.0] * 20_000), (7, [2.0] * 20_000)]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(embeddings(spark, rows, "double"))
    )
    expected = [
        (1, 1, 1),
        (2, 1, 1),
        (2, 1, 1),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 6),
    ]
    expected += [(vec_id, 0, vec_id) for vec_id in [*range(20, 32), None]]
    assert collect_sorted_tuples(result_df, *result_df.columns) == [
        (*row, row[0] == row[2]) for row in expected
    ]


def test_empty_input(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).count() == 0
