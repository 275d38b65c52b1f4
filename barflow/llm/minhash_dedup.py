"""Cluster near-duplicate documents using a Hamming join on b-bit MinHash signatures and exact verification.

1. Collapse documents with identical shingle sets into one node.
2. Index the node signatures in the `hamming_join` multi-index.
3. Verify each node against one pivot from its buckets. This connects n near duplicates with n comparisons instead of
   n², and is repeated with new pivots while it remains cost-effective.
4. Prune oversized buckets, where a common passage groups unrelated nodes, by removing nodes with too many unique
   shingles.
5. Verify all pairs within the signature distance that are still in different components, unless their sizes or parity
   bitmaps rule out a match. A node with many candidates verifies the nearest first, and the rest only if they are
   still in other components afterwards.

The resulting components match those from verifying every candidate pair; only pairs that cannot affect them are
skipped. With 20 chunks, the probability that a pair falls outside the signature distance is about 1e-6 at a similarity
of exactly 0.75, and 2e-9 at 0.8.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.columns import pack_rows, sanitize_text, unpack_rows
from barflow.llm.components import connected_components, stored, with_component
from barflow.llm.hamming_join import Buckets
from barflow.llm.signatures import (
    SIGNATURE_SCHEMA,
    hashed_shingles,
    min_symmetric_difference,
    shingle_set,
    sign,
)
from barflow.operators.skew import broadcast_if_small, lookup_join, salted_join
from barflow.session import checkpoint

_PAIRS_PER_PART = 2000
_SETS_PER_TASK = 10_000
_FIRST_PARTNERS = 8

# At or below this many unresolved pairs per bucket member, comparing them all is cheaper than another pivot round.
_CHEAP_PAIRS_PER_MEMBER = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of `width`-word shingles have a Jaccard similarity of at least `percent` percent.

    `chunks` is the number of chunks per signature. Thresholds well below 70 percent need many more chunks to keep the
    false negative rate low.
    """

    percent: int = 75
    width: int = 5
    chunks: int = 20

    def __post_init__(self):
        if not 50 < self.percent <= 100:
            raise ValueError(
                "the signature distance only covers similarities above 50 percent"
            )

    def reached(self, intersection_size, union_size):
        return 100 * intersection_size >= self.percent * union_size


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    get_shingles = lru_cache(maxsize=2)(partial(shingle_set, width=similarity.width))

    def is_match(text_a: pa.Scalar, text_b: pa.Scalar) -> bool:
        left = get_shingles(text_a.as_py())
        right = get_shingles(text_b.as_py())
        n_shared = len(left & right)
        return n_shared > 0 and similarity.reached(
            n_shared, len(left) + len(right) - n_shared
        )

    for batch in batches:
        yield batch.select(["a", "b"]).filter(
            pa.array(map(is_match, batch["text_a"], batch["text_b"]), pa.bool_())
        )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (a, b) that meet the similarity threshold on their full, unhashed shingle sets."""
    pairs = stored(pairs)
    doc_ids = broadcast_if_small(
        pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    )
    texts = checkpoint(
        texts.join(doc_ids, "doc_id", "left_semi").select(
            "doc_id", F.col("text").cast("binary")
        )
    )
    text_pairs = salted_join(
        pairs, texts.toDF("a", "text_a"), ["a"], "inner", "b", _PAIRS_PER_PART
    )
    text_pairs = salted_join(
        text_pairs, texts.toDF("b", "text_b"), ["b"], "inner", "a", _PAIRS_PER_PART
    )
    return text_pairs.mapInArrow(
        partial(_verify_pairs, similarity=similarity), "a long, b long"
    )


def _filter_candidate_nodes(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Given (node, component) rows, return the nodes that could still match a node in another component.

    A node qualifies if it shares enough shingles with all other components combined.
    """
    node_texts = texts.withColumnRenamed("doc_id", "node").join(
        broadcast_if_small(nodes), "node"
    )
    sets = checkpoint(
        node_texts.select(
            "node", "component", hashed_shingles("text", similarity.width).alias("set")
        )
    )
    shingles = (
        sets.withColumn("size", F.size("set"))
        .withColumn("shingle", F.explode("set"))
        .drop("set")
    )
    common_shingles = stored(
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            (F.min("component") < F.max("component")).alias("is_common"),
        )
        .filter("is_common")
    )
    shared_shingles = lookup_join(
        shingles,
        common_shingles,
        "shingle",
        "left_semi",
        spread_by="node",
        size="holders",
    )
    shared_counts = shared_shingles.groupBy("node", "size").count()
    return (
        shared_counts.filter(similarity.reached(F.col("count"), F.col("size")))
        .select("node")
        .distinct()
    )


def _may_meet_threshold(
    sets: pa.RecordBatch, i: np.ndarray, j: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return a mask of the pairs whose Jaccard similarity upper bound meets the threshold.

    Two sets with combined size t and a symmetric difference of size d have a similarity of (t - d) / (t + d).
    """
    sizes = sets["n_shingles"].to_numpy()
    total_size = sizes[i] + sizes[j]
    min_difference = np.maximum(
        np.abs(sizes[i] - sizes[j]), min_symmetric_difference(sets["parity"], i, j)
    )
    return similarity.reached(total_size - min_difference, total_size + min_difference)


def _find_spanning_edges(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that yield the same connected components as the full similarity graph over `sets`."""
    buckets = Buckets.index(sets)
    n_members, n_pairs = buckets.load()
    edges = sets.select("node", "node").limit(0)
    for pivot_round in count(1):
        edges = connected_components(
            _confirmed(buckets.pivot_pairs(), texts, similarity).union(edges)
        )
        buckets = buckets.merged(edges, pivot_round)
        prev_n_pairs, (_, n_pairs) = n_pairs, buckets.load()
        if n_pairs <= _CHEAP_PAIRS_PER_MEMBER * n_members or n_pairs > prev_n_pairs / 2:
            break

    if (hot_bucket_nodes := buckets.crowd()) is not None:
        buckets = buckets.thinned(
            _filter_candidate_nodes(hot_bucket_nodes, texts, similarity)
        )
    top_k = _FIRST_PARTNERS
    while True:
        candidates = stored(
            buckets.close_pairs(
                sets, partial(_may_meet_threshold, similarity=similarity), top_k
            )
        )
        edges = _confirmed(
            candidates.select("a", "b").distinct(), texts, similarity
        ).union(edges)
        if (pending_keys := candidates.select("key").dropna()).isEmpty():
            return edges
        edges = connected_components(edges)
        buckets = buckets.only(pending_keys).merged(edges)
        top_k = top_k**3


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each (doc_id, text) row to a cluster of near duplicates.

    Returns doc_id, n_shingles, component_id (the smallest id in the connected component) and kept.

    The full text is compared, with only A-Z lowercased. A text shorter than the shingle width forms one shingle, and
    the threshold is inclusive. Null or blank texts never match. Rows with a null id never match either; they are kept
    with a null component. Rows with a duplicate id are all returned, in that id's component. Empty input produces
    empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    signatures = checkpoint(
        texts.mapInArrow(
            partial(sign, width=similarity.width, chunks=similarity.chunks),
            SIGNATURE_SCHEMA,
        )
    )
    valid = signatures.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))

    duplicate_groups = valid.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    duplicate_groups = stored(duplicate_groups.filter(F.col("copies") > 1))
    valid = lookup_join(
        valid,
        duplicate_groups,
        "fingerprint",
        "left",
        spread_by="doc_id",
        size="copies",
    )
    is_duplicate = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    sets = valid.filter(~is_duplicate).select(
        F.col("doc_id").alias("node"), "n_shingles", "signature", "parity", "copies"
    )
    # Duplicate input rows can remain only for sets that occur more than once, so deduplicate just those.
    sets = sets.filter(F.isnull("copies")).union(
        sets.dropna(subset="copies").distinct()
    )
    sets = stored(sets.drop("copies"), _SETS_PER_TASK)

    edges = _find_spanning_edges(sets, texts, similarity).union(
        valid.filter(is_duplicate).select("doc_id", "first")
    )
    nodes = signatures.select(F.col("doc_id").alias("node"), "n_shingles")
    return with_component(
        nodes, connected_components(edges), spread_by="n_shingles"
    ).select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("node").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged input row per cluster, as selected by `find_near_duplicates`.

    If several rows share the retained id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    id_counts = (
        find_near_duplicates(docs, similarity)
        .filter(F.isnotnull("doc_id"))
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = broadcast_if_small(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )
    rows = pack_rows(docs, doc_id=F.col("doc_id").cast("long"))
    result = rows.join(affected_ids, "doc_id", "left_anti").select("row")
    duplicate_ids = affected_ids.filter("kept")
    if not duplicate_ids.isEmpty():
        first_row = F.min_by("row", sanitize_text("row.text")).alias("row")
        result = result.union(
            rows.join(duplicate_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(first_row)
            .select("row")
        )
    return unpack_rows(result)
