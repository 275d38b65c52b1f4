"""Multi-index Hamming similarity join on signatures (Norouzi, Punjani and Fleet, "Fast search in Hamming space").

If two signatures of m chunks differ in fewer than 2m symbols, some chunk differs in at most one symbol. Each chunk is
indexed once per possible mismatch position, so every such pair is guaranteed to share a bucket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.components import stored, with_component
from barflow.llm.signatures import chunk_hamming_distance, chunk_number, probe_keys
from barflow.llm.tasks import concat_ranges
from barflow.llm.tiles import with_tiles
from barflow.operators.skew import lookup_join, salted_join, spread

TILE_ROWS = 2048

# A bucket is oversized if it has more than this many members outside its largest component. At that size,
# prefiltering the members is cheaper than comparing them pairwise.
CROWD = 2 * TILE_ROWS

# Minimum shared buckets for a node to be checked against a pivot before the full join. Near-duplicates share dozens.
_MIN_PIVOT_VOTES = 3
_PAIRS_AT_ONCE = 12_000

# Takes a batch of signature rows and two arrays of row indices, and returns a mask of the pairs to keep.
PairPredicate = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


def max_distance(chunks: int) -> int:
    """Return the largest Hamming distance for which the pigeonhole guarantee holds."""
    return 2 * chunks - 1


@dataclass(frozen=True)
class Buckets:
    """The unresolved index buckets, meaning those with nodes from more than one connected component.

    `members` has (key, node, component). `summary` has one row per key with the member and candidate pair counts,
    the largest component, and the member chosen as the pivot.
    """

    members: DataFrame
    summary: DataFrame

    @classmethod
    def index(cls, signatures: DataFrame) -> "Buckets":
        """Build the index from (node, signature) rows, with each node in its own component.

        A bucket's pivot is the member with the most collisions across all its buckets: among duplicates, the original.
        """
        chunks = signatures.select(
            "node", F.posexplode("signature").alias("number", "chunk")
        )
        entries = chunks.select(
            F.explode(probe_keys(F.col("number"), F.col("chunk"))).alias("key"), "node"
        )
        sizes = stored(entries.groupBy("key").count().filter(F.col("count") > 1))
        members = salted_join(
            entries,
            sizes.hint("shuffle_hash"),
            ["key"],
            "inner",
            spread_by="node",
            size="count",
        )
        collisions = F.sum("count").over(Window.partitionBy("node"))
        return cls._summarised(
            members.withColumn("component", F.col("node")), collisions
        )

    @classmethod
    def _summarised(cls, members: DataFrame, priority: Column) -> "Buckets":
        """Aggregate members by bucket. The pivot has the highest `priority`, with ties broken by the highest id."""
        members = stored(
            members.select("key", "node", "component", priority.alias("claim"))
        )
        size = F.col("size").cast("double")
        summary = (
            members.groupBy("key", "component")
            .agg(
                F.count("*").alias("size"),
                F.max(F.struct("claim", "node", "component")).alias("pivot"),
            )
            .groupBy("key")
            .agg(
                F.sum("size").alias("n_members"),
                (F.sum("size") - F.max("size")).alias("n_minor"),
                ((F.sum(size) ** 2 - F.sum(size**2)) / 2).alias("n_pairs"),
                F.max_by("component", "size").alias("major"),
                F.max("pivot").alias("pivot"),
            )
        )
        return cls(members, stored(summary.filter(F.col("n_minor") > 0)))

    def _open_members(self, *columns: str) -> DataFrame:
        summary = self.summary.select("key", "n_members", *columns)
        return salted_join(
            self.members.drop("claim"),
            summary,
            ["key"],
            "inner",
            spread_by="node",
            size="n_members",
        )

    def merged(self, components: DataFrame, seed: int = 0) -> "Buckets":
        """Reassign nodes to `components` and return the buckets that remain unresolved, with random pivots."""
        members = with_component(
            self._open_members().select("key", "node"), components, spread_by="key"
        )
        return self._summarised(members, F.xxhash64("node", F.lit(seed)))

    def only(self, keys: DataFrame) -> "Buckets":
        return Buckets(
            self.members, stored(self.summary.join(keys.distinct(), "key", "left_semi"))
        )

    def load(self) -> tuple[int, float]:
        """Return the total member and candidate pair counts across all buckets."""
        n_members, n_pairs = self.summary.agg(
            F.sum("n_members"), F.sum("n_pairs")
        ).first()
        return n_members or 0, n_pairs or 0.0

    def crowd(self) -> DataFrame | None:
        """Return the distinct (node, component) rows of oversized buckets, or None if there are none."""
        if self.summary.filter(F.col("n_minor") > CROWD).isEmpty():
            return None
        return (
            self._open_members("n_minor")
            .filter(F.col("n_minor") > CROWD)
            .select("node", "component")
            .distinct()
        )

    def thinned(self, retained_nodes: DataFrame) -> "Buckets":
        """Filter oversized buckets down to `retained_nodes`, keeping all members of the other buckets."""
        retained_nodes = stored(retained_nodes.withColumn("stays", F.lit(True)))
        members = lookup_join(
            self._open_members("n_minor"),
            retained_nodes,
            "node",
            "left",
            spread_by="key",
        )
        return self._summarised(
            members.filter(F.col("stays") | (F.col("n_minor") <= CROWD)), F.lit(0)
        )

    def pivot_pairs(self) -> DataFrame:
        """Return at most one (a, b) pair per node: the node and its most frequent pivot from another component."""
        return (
            self._open_members("pivot")
            .filter(F.col("component") != F.col("pivot.component"))
            .groupBy("node", "pivot")
            .count()
            .filter(F.col("count") >= _MIN_PIVOT_VOTES)
            .groupBy(F.col("node").alias("a"))
            .agg(F.max(F.struct("count", "pivot"))["pivot"]["node"].alias("b"))
        )

    def close_pairs(
        self, signatures: DataFrame, wanted: PairPredicate, partners: int
    ) -> DataFrame:
        """Return (a, b, key) for cross-component node pairs that are within `max_distance` and satisfy `wanted`.

        A bucket's largest component is compared only with the others, in tiles of bounded size. Each tile emits at most
        `partners` nearest matches per node. If matches were truncated, `key` identifies the bucket to join again.
        """
        rows = self._open_members("major", "n_minor").join(signatures, "node")
        is_minor = F.col("component") != F.col("major")
        tiles = with_tiles(
            rows,
            is_minor,
            *(F.ceil(F.col(size) / TILE_ROWS) for size in ("n_minor", "n_members")),
        )
        tile_id = F.xxhash64("key", "line", "column").alias("tile")
        role_cols = is_minor.alias("is_minor"), "resides", "visits"
        tiles = tiles.select(
            tile_id, "key", "component", *role_cols, *signatures.columns
        )
        join_fn = partial(_join_tiles, wanted=wanted, partners=partners)
        return (
            spread(tiles, "tile")
            .sortWithinPartitions("tile")
            .mapInArrow(join_fn, "a long, b long, key long")
        )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches to tile boundaries. Most tiles are too small to be worth processing individually."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = int(np.searchsorted(rows["tile"], rows["tile"][-1].as_py()))
        yield from [rows[:last_tile_start]] if last_tile_start else []
        pending = [rows[last_tile_start:]]
    yield from pending


def _iter_candidate_pairs(
    rows: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (left, right) row indices for the cross-component pairs within each tile.

    The `resides` column flags the left side of the join, and `visits` the right side.
    """
    tile_ids, component, is_minor, is_left, is_right = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("tile", "component", "is_minor", "resides", "visits")
    )
    starts = np.searchsorted(tile_ids, tile_ids)
    ends = np.searchsorted(tile_ids, tile_ids, "right")
    left_indices = np.flatnonzero(is_left)
    batch_ids = np.cumsum((ends - starts)[left_indices]) // _PAIRS_AT_ONCE
    for batch in np.split(left_indices, np.flatnonzero(np.diff(batch_ids)) + 1):
        i = np.repeat(batch, ends[batch] - starts[batch])
        j = concat_ranges(starts[batch], ends[batch])
        is_candidate = is_right[j] & (~is_minor[j] | (component[i] < component[j]))
        yield i[is_candidate], j[is_candidate]


def _filter_first_chunk_matches(
    chunks: np.ndarray, number: np.ndarray, i: np.ndarray, j: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (i, j, distance) for pairs within `max_distance` that have no matching chunk before their bucket's chunk.

    `chunks` has one row per chunk, and chunks match if they differ in at most one symbol. Similar signatures match on
    an early chunk and dissimilar ones soon exceed the distance limit, so each iteration prunes the candidates further.
    """
    distance = np.zeros(len(i), np.int16)
    for chunk_idx, chunk in enumerate(chunks):
        mismatches = chunk_hamming_distance(chunk.take(i), chunk.take(j))
        distance += mismatches
        keep_mask = ((mismatches > 1) | (number.take(i) <= chunk_idx)) & (
            distance <= max_distance(len(chunks))
        )
        if not keep_mask.all():
            i, j, distance = (values.compress(keep_mask) for values in (i, j, distance))
    return i, j, distance


def _join_tiles(
    batches: Iterator[pa.RecordBatch], wanted: PairPredicate, partners: int
) -> Iterator[pa.RecordBatch]:
    for rows in _align_batches_to_tiles(batches):
        nodes = rows["node"].to_numpy()
        keys = rows["key"].to_numpy()
        chunks = rows["signature"].flatten().to_numpy().reshape(len(rows), -1).T.copy()
        chunk_ids = chunk_number(keys)
        for candidates in _iter_candidate_pairs(rows):
            i, j, distance = _filter_first_chunk_matches(chunks, chunk_ids, *candidates)
            if len(i) and len(matches := np.flatnonzero(wanted(rows, i, j))):
                matches = matches[
                    np.lexsort((nodes[j[matches]], distance[matches], i[matches]))
                ]
                i, j = i[matches], j[matches]
                in_top_k = np.arange(len(i)) - np.searchsorted(i, i) < partners
                retry_keys = pa.array(keys[i], mask=~np.isin(i, i[~in_top_k]))
                pairs = {
                    "a": np.maximum(nodes[i], nodes[j]),
                    "b": np.minimum(nodes[i], nodes[j]),
                    "key": retry_keys,
                }
                yield pa.record_batch(pairs).filter(in_top_k)
