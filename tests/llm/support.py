"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.schemas import LONG, STRING, struct
from tests.support import frame

DOCUMENTS = struct(doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG)

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """row words lines page cut at key size count node component kept copies taken target score toxic terms host
    path paths n_words n_tokens token_ids decoded start ids vector cell tokenizer document copy _part a.b""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of `n_words` random words, nearly all distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 7)))
        for _ in range(n_words)
    )


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples, optionally followed by source and language."""
    return frame(
        spark,
        DOCUMENTS,
        [dict(zip(["doc_id", "text", "source", "lang"], row)) for row in rows],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
