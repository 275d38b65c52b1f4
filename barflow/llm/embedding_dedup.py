"""Near-duplicate detection for embeddings, using an exact subspace pigeonhole join.

Each block of rotated coordinates is range-joined on a grid (see `subspaces`): a vector has one home cell per block and
probes the cells within the block's distance budget. Cells are split into tiles of bounded size to handle skew. Each
tile verifies its candidates on the full vectors and emits a link count and a spanning edge per vector instead of pairs.

There are no false negatives. Pruning depends on the threshold: near 1 a vector probes few cells, while at 0.9 its
search radius exceeds a coordinate's spread and the cost on isotropic data remains close to quadratic.
"""

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.components import connected_components, stored, with_component
from barflow.llm.subspaces import (
    Points,
    Subspaces,
    quantize_vectors,
    rescale_vectors,
    rotation,
    union_sets,
)
from barflow.llm.tasks import split_bytes, flatten_bytes
from barflow.llm.tiles import with_tiles
from barflow.operators.skew import lookup_join
from barflow.schemas import BOOLEAN, LONG, struct
from barflow.session import checkpoint

MIN_COSINE = 0.9
BLOCK_WIDTH = 8
CELL_ROWS = 8192

_PROBES_PER_HOME_ROW = 4
_VALUES_PER_BATCH = 1 << 20
_CELL_SCHEMA = struct(dimensions=LONG, block=LONG, number=LONG)
_TILE_RESULT_SCHEMA = struct(node=LONG, n_links=LONG, root=LONG)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each vector's quantized code and original values into a binary `point` column, which is cheap to shuffle."""
    get_rotation = cache(rotation)
    for dimensions, batch in _split_by_dimensions(batches, _VALUES_PER_BATCH):
        vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), dimensions)
        data = np.hstack(
            [
                quantize_vectors(vectors, get_rotation).view(np.uint8),
                vectors.view(np.uint8),
            ]
        )
        points = split_bytes(data, data.shape[1] * np.arange(len(batch) + 1))
        yield batch.drop_columns("vector").append_column(
            "point", points.cast(pa.binary())
        )


def _decode(points: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary points into their quantized codes and original vectors."""
    codes, vectors = np.hsplit(
        flatten_bytes(points)[0].reshape(len(points), -1), [2 * dimensions]
    )
    return codes.view(np.int16), vectors.view(f"f{vectors.shape[1] // dimensions}")


def _split_by_dimensions(
    batches: Iterator[pa.RecordBatch], max_values: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for dimensions in pc.unique(batch["dimensions"]).to_pylist():
            rows, chunk_size = batch.filter(
                pc.equal(batch["dimensions"], dimensions)
            ), max(1, max_values // dimensions)
            yield from (
                (dimensions, rows.slice(start, chunk_size))
                for start in range(0, len(rows), chunk_size)
            )


def _assign_cells(
    batches: Iterator[pa.RecordBatch],
    min_cosine: float,
    width: int,
    halvings: int,
    carried: list[str],
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each home or probed cell of each vector, passing through the `carried` columns."""
    for dimensions, batch in _split_by_dimensions(
        batches, (_VALUES_PER_BATCH * width) >> halvings
    ):
        subspaces, (codes, _) = Subspaces(dimensions, width, min_cosine), _decode(
            batch["point"], dimensions
        )
        for block_index, block in enumerate(subspaces.blocks):
            row_indices, cells, is_home = subspaces.cells(codes, block, halvings)
            cell_fields = [
                np.full(len(row_indices), dimensions),
                np.full(len(row_indices), block_index),
                cells,
            ]
            cell_cols = {
                "cell": pa.StructArray.from_arrays(cell_fields, _CELL_SCHEMA.names),
                "is_home": is_home,
            }
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in carried} | cell_cols
            )


def _compute_grid_sizes(assignments_df: DataFrame, cell_rows: int) -> DataFrame:
    """Size the tile grid of each cell with home rows: `n_lines` splits its home rows and `n_columns` all its rows."""
    grid_sizes_df = assignments_df.groupBy("cell").agg(
        F.count("*").alias("n_rows"),
        F.ceil(F.count_if("is_home") / (2 * cell_rows)).alias("n_lines"),
        F.ceil(F.count("*") / (2 * cell_rows * _PROBES_PER_HOME_ROW)).alias(
            "n_columns"
        ),
    )
    return stored(grid_sizes_df.filter("n_lines > 0"))


def _assign_tiles(assignments_df: DataFrame, grid_sizes_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        assignments_df, grid_sizes_df, "cell", "inner", spread_by="node", size="n_rows"
    )
    return with_tiles(
        joined_df, F.col("is_home"), F.col("n_lines"), F.col("n_columns")
    ).drop(*grid_sizes_df.columns[1:])


def _cluster_tile(tile: pa.Table, min_cosine: float, width: int) -> pa.Table:
    """Cluster a tile with union-find and return (node, n_links, root) for each vector with at least one link."""
    cell = tile["cell"][0].as_py()
    nodes, copies, is_home = (
        tile[name].to_numpy() for name in ("node", "copies", "is_home")
    )
    codes, vectors = _decode(tile["point"].combine_chunks(), cell["dimensions"])
    points = Points(
        np.arange(len(tile)), codes.astype(np.float32), rescale_vectors(vectors)
    )
    home_points = points[tile["resides"].to_numpy()]
    probe_points = points[tile["visits"].to_numpy()]

    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for i, j in Subspaces(cell["dimensions"], width, min_cosine).links(
        home_points, probe_points, cell["block"]
    ):
        dedup_mask = ~is_home[j] | (nodes[i] < nodes[j])
        i, j = i[dedup_mask], j[dedup_mask]
        np.add.at(n_links, i, copies[j])
        np.add.at(n_links, j, copies[i])
        union_sets(roots, i, j)
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _similarity_join(
    vectors_df: DataFrame, min_cosine: float, width: int, cell_rows: int
) -> DataFrame:
    """Assign distinct (node, copies, vector) rows to tiles and return the combined `_cluster_tile` results."""
    vectors_df = vectors_df.select(
        "node", "copies", F.size("vector").alias("dimensions"), "vector"
    )
    points_df = checkpoint(
        vectors_df.mapInArrow(
            _encode, "node long, copies long, dimensions int, point binary"
        )
    )
    halvings = math.ceil(math.log2(max(1, points_df.count() / cell_rows)))

    def map_to_cells(*carried: str) -> DataFrame:
        assign_fn = partial(
            _assign_cells,
            min_cosine=min_cosine,
            width=width,
            halvings=halvings,
            carried=list(carried),
        )
        return points_df.mapInArrow(
            assign_fn,
            struct(
                points_df.select(*carried).schema, cell=_CELL_SCHEMA, is_home=BOOLEAN
            ),
        )

    tiles = _assign_tiles(
        map_to_cells("node", "copies", "point"),
        _compute_grid_sizes(map_to_cells(), cell_rows),
    ).groupBy("cell", "line", "column")
    return stored(
        tiles.applyInArrow(
            lambda tile: _cluster_tile(tile, min_cosine, width), _TILE_RESULT_SCHEMA
        )
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_width: int = BLOCK_WIDTH,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return vec_id, n_links, component_id (the smallest reachable id) and kept for each (vec_id, embedding) row.

    Two vectors are linked if their cosine similarity, in double precision, is at least `min_cosine`. `block_width` and
    `cell_rows` affect performance only. Vectors of different dimensions are never linked. Vectors that are null, empty,
    all zero, or contain null or non-finite values have no links. Rows with a null id also have no links, and are kept
    with a null component. Rows with the same id are represented by their smallest valid vector and all share its
    result. Empty input gives empty output.
    """
    input_df = embeddings_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    if dict(input_df.dtypes)["vector"] != "array<float>":
        input_df = input_df.withColumn("vector", F.col("vector").cast("array<double>"))
    vectors_df = checkpoint(
        input_df.filter(F.isnotnull("vec_id") & _is_valid_vector(F.col("vector")))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn(
            "digest", F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
        )
    )
    # Collapse exact duplicates into a single node, whose links are weighted by the number of copies.
    groups_df = stored(
        vectors_df.groupBy("digest").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    members_df = lookup_join(
        vectors_df, groups_df, "digest", "inner", spread_by="vec_id", size="copies"
    )
    matches_df = _similarity_join(
        members_df.filter(F.col("vec_id") == F.col("node")),
        min_cosine,
        block_width,
        cell_rows,
    )

    link_counts_df = stored(
        matches_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    )
    members_df = lookup_join(
        members_df.select("vec_id", "node", "copies"),
        link_counts_df,
        "node",
        "left",
        spread_by="vec_id",
    )
    members_df = with_component(
        members_df,
        connected_components(matches_df.select("node", "root").distinct()),
        "vec_id",
    )
    component_id = F.coalesce("component", "vec_id")
    return (
        input_df.select("vec_id")
        .join(members_df, "vec_id", "left")
        .select(
            "vec_id",
            (
                F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
            ).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )
