import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm import hamming_join, minhash_dedup
from barflow.llm.hamming_join import Buckets, max_distance
from barflow.llm.minhash_dedup import drop_near_duplicates, find_near_duplicates
from barflow.llm.signatures import (
    CHUNK_SYMBOLS,
    SYMBOL_BITS,
    min_symmetric_difference,
    shingle_set,
    sign,
)
from tests.llm.support import (
    documents,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


def cluster_by_brute_force(texts: list[str]) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
        )
        shingle_sets.append(
            {
                " ".join(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if set_a and 4 * len(set_a & set_b) >= 3 * len(set_a | set_b)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def test_hamming_join_finds_all_pairs_within_max_distance(spark, monkeypatch):
    monkeypatch.setattr(hamming_join, "TILE_ROWS", 16)
    n_chunks, rng = 3, np.random.default_rng(0)
    symbols = rng.choice(
        [0, 1, 1 << SYMBOL_BITS - 1, (1 << SYMBOL_BITS) - 1],
        (250, n_chunks * CHUNK_SYMBOLS),
    )
    symbols = np.where(rng.random(symbols.shape) < 0.5, symbols, symbols[0])
    packed = (
        symbols.reshape(-1, n_chunks, CHUNK_SYMBOLS)
        << SYMBOL_BITS * np.arange(CHUNK_SYMBOLS)
    ).sum(axis=2)
    signatures_df = spark.createDataFrame(
        list(enumerate(packed.tolist())), "node long, signature array<long>"
    )
    within_distance = np.tril(
        (symbols[:, None] != symbols).sum(axis=2) <= max_distance(n_chunks), -1
    )
    pairs_df = Buckets.index(signatures_df).close_pairs(
        signatures_df, lambda _, i, j: i != j, partners=250
    )
    assert collect_sorted_tuples(pairs_df.distinct(), "a", "b", "key") == [
        (*pair, None) for pair in zip(*np.nonzero(within_distance))
    ]


def test_parity_bitmaps_give_tight_lower_bound_on_symmetric_difference(monkeypatch):
    monkeypatch.setattr("barflow.llm.signatures._PARITY_WORDS_AT_ONCE", 100)
    rng = random.Random(3)
    pairs = [
        (
            generate_text(size, size),
            apply_random_edits(generate_text(size, size + 9), 3, rng),
        )
        for size in range(40, 300, 3)
    ]
    text_batch = pa.record_batch(
        {
            "doc_id": range(2 * len(pairs)),
            "text": [text for pair in pairs for text in pair],
        }
    )
    (signature_batch,) = sign(iter([text_batch]), width=5, chunks=1)
    lower_bounds = min_symmetric_difference(
        signature_batch["parity"], *np.arange(len(text_batch)).reshape(-1, 2).T
    )
    exact_sizes = [
        len(shingle_set(a.encode(), 5) ^ shingle_set(b.encode(), 5)) for a, b in pairs
    ]
    assert (lower_bounds <= exact_sizes).all()
    assert lower_bounds.sum() > 0.9 * sum(exact_sizes)


def test_components_match_brute_force(spark, either_join, monkeypatch):
    monkeypatch.setattr(hamming_join, "CROWD", 4)
    monkeypatch.setattr(minhash_dedup, "_FIRST_PARTNERS", 2)
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(seed, 150), rng.randint(0, 6), rng)
        for seed in range(12)
        for _ in range(12)
    ]
    chain_words = generate_text(20, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    # Sets of 100 and 75 shingles are exactly at the Jaccard threshold; sets of 100 and 74 are just below it.
    texts += [
        generate_text(seed, n_words)
        for seed in range(30, 70)
        for n_words in (104, 78 + seed % 2)
    ]
    texts += [
        f"{generate_text(99, 70)} {generate_text(seed, 25)}" for seed in range(100, 140)
    ]
    texts += [
        "Two  WORDS",
        "two\nwords",
        "words two",
        "Étoile",
        "étoile",
        "a b",
        "a b",
        "x " * 9,
        "x " * 5,
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(
        result_df, *result_df.columns
    ) == cluster_by_brute_force(texts)


@pytest.mark.parametrize(
    "votes, most_checks", [(3, 2), (99, 100)], ids=["with pivots", "without"]
)
def test_large_component_verifies_few_candidate_pairs_per_document(
    spark, monkeypatch, votes, most_checks
):
    monkeypatch.setattr(hamming_join, "_MIN_PIVOT_VOTES", votes)
    pair_counts = []
    original_confirmed = minhash_dedup._confirmed

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(minhash_dedup, "_confirmed", count_and_verify)
    rng = random.Random(2)
    docs_df = documents(
        spark,
        [
            (doc_id, apply_random_edits(generate_text(0, 200), doc_id % 3, rng))
            for doc_id in range(1500)
        ],
    )
    assert collect_sorted_tuples(
        find_near_duplicates(docs_df).filter("kept"), "doc_id"
    ) == [(0,)]
    assert sum(pair_counts) < 1000 * most_checks


def test_edge_case_rows(spark):
    long_text = generate_text(0, 150_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (None, "same"),
        (-5, "same"),
        (-5, "same"),
        (6, "same"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *rows,
                (7, long_text),
                (8, f"{long_text} end"),
                (9, long_text[: len(long_text) // 2]),
            ],
        )
    )
    expected = [
        (-5, -5),
        (-5, -5),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (6, -5),
        (7, 7),
        (8, 7),
        (9, 9),
        (None, None),
    ]
    assert (
        collect_sorted_tuples(find_near_duplicates(docs_df), "doc_id", "component_id")
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [-5, 1, 2, 3, 4, 7, 9, None]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
