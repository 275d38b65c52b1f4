"""Toxicity tests using synthetic insults: any word that starts with one of `TOXIC_STEMS`."""

import random

import numpy as np
import pytest

from barflow.llm.block_max import BlockMaxIndex
from barflow.llm.terms import Term, count_terms, select_discriminative_terms
from barflow.llm.toxicity import score_toxicity
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import collect_records, collect_sorted_tuples

TOXIC_STEMS = ["zrälk", "qwöx", "jübb"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def make_text(seed: int, toxic: bool) -> str:
    rng = random.Random(seed)
    insults = [
        rng.choice(TOXIC_STEMS).title() + generate_text(rng.random(), 1) + "!"
        for _ in range(3 * toxic)
    ]
    return " ".join([generate_text(seed, rng.randint(20, 150)), *insults])


def to_sparse(row: np.ndarray):
    return np.flatnonzero(row), row[row > 0]


@pytest.mark.parametrize("k", [1, 10, 2000])
def test_block_max_search_matches_brute_force_including_ties(k):
    rng = np.random.default_rng(k)
    vectors, queries = (
        rng.integers(1, 4, (n, 40)) * (rng.random((n, 40)) < 0.1) * 1.0
        for n in (1000, 50)
    )
    index = BlockMaxIndex([to_sparse(row) for row in vectors], 40)
    for query, scores in zip(queries, queries @ vectors.T):
        top_k_ids = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        actual_ids, actual_scores = index.search(to_sparse(query), k)
        assert (actual_ids.tolist(), actual_scores.tolist()) == (
            top_k_ids.tolist(),
            scores[top_k_ids].tolist(),
        )


def test_block_max_search_prunes_low_scoring_blocks(monkeypatch):
    index = BlockMaxIndex(
        [(np.array([0]), np.array([1.0 + i])) for i in range(3200)], 1
    )
    scored_runs, score_fn = [], index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda runs, weights: scored_runs.extend(runs) or score_fn(runs, weights),
    )
    assert index.search((np.array([0]), np.array([1.0])), 3)[0].tolist() == [
        3199,
        3198,
        3197,
    ]
    assert len(scored_runs) == 2


def test_counts_words_and_prefixes(spark):
    docs = documents(spark, [(1, "ÉCLAIR, éclat; ec-lair éc"), (2, "")])
    counts = count_terms(
        docs,
        [
            Term("lair"),
            Term("écl*", True),
            Term("éc"),
            Term("éclat*"),
            Term("ec", True),
        ],
    )
    assert collect_sorted_tuples(counts, *counts.columns) == [
        (1, 5, [0, 1, 2, 3], [1, 2, 1, 1]),
        (2, 0, [], []),
    ]


def test_selects_rare_toxic_terms_after_common_terms(spark):
    suffixes = ["zrälk"] * 60 + ["qwöx qwöx"] * 2 + [""] * 200
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)} {suffix}", bool(suffix))
        for doc_id, suffix in enumerate(suffixes)
    ]
    terms = select_discriminative_terms(
        spark.createDataFrame(rows, "doc_id long, text string, toxic boolean"),
        max_terms=100,
    )
    assert terms[:4] == [Term(text) for text in ("zrä*", "zräl*", "zrälk", "zrälk*")]
    assert terms[4:] == [
        Term(text, only_stressed=True) for text in ("qwö*", "qwöx", "qwöx*")
    ]


def test_classifies_held_out_documents_with_evidence(spark):
    toxic = {doc_id: doc_id % 7 == 0 for doc_id in range(700)}
    docs = documents(
        spark,
        [(doc_id, make_text(doc_id, is_toxic)) for doc_id, is_toxic in toxic.items()],
    )
    labels = make_labels_df(
        spark, [(doc_id, int(toxic[doc_id])) for doc_id in range(500)]
    )
    scores = score_toxicity(docs, labels, max_examples=400)
    for row in collect_records(scores.filter("doc_id >= 500")):
        assert row["score"] > 0.8 if toxic[row["doc_id"]] else row["score"] < 0.05
        assert (
            toxic[row["neighbours"][0]["doc_id"]]
            == toxic[row["doc_id"]]
            == bool(row["terms"])
        )
        assert all(neighbour["doc_id"] < 500 for neighbour in row["neighbours"])
        assert all(term[:3] in "".join(TOXIC_STEMS) for term in row["terms"])


def test_scores_are_calibrated_with_conflicting_labels(spark):
    rows = [
        (doc_id, "zrälk there" if doc_id < 200 else "hello there")
        for doc_id in range(4000)
    ]
    labels = [(doc_id, int(doc_id < 120 or doc_id >= 3924)) for doc_id in range(4000)]
    scores = dict(
        collect_sorted_tuples(
            score_toxicity(documents(spark, rows), make_labels_df(spark, labels)),
            "doc_id",
            "score",
        )
    )
    assert (scores[0], scores[999]) == pytest.approx((0.6, 0.02), abs=0.01)


def test_edge_case_rows(spark):
    rows = [(doc_id, make_text(doc_id, doc_id < 30)) for doc_id in range(120)]
    text_with_toxic_suffix = generate_text(0, 100_000) + " Zrälk qwöx jübb" * 1000
    rows += [
        rows[0],
        (None, make_text(500, True)),
        (200, None),
        (201, ""),
        (202, text_with_toxic_suffix),
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(120)] + [
        (0, 0),
        (None, 1),
        (201, None),
        (999, 1),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scores = collect_sorted_tuples(
        score_toxicity(docs, make_labels_df(spark, labels)), "doc_id", "score"
    )
    assert len(scores) == len(rows)
    assert [doc_id for doc_id, score in scores if score > 0.3] == [
        0,
        *range(30),
        202,
        None,
    ]


def test_empty_labels_or_documents(spark):
    docs = documents(spark, [(1, "zrälk"), (2, None)])
    assert collect_sorted_tuples(
        score_toxicity(docs, make_labels_df(spark, [])), "score", "neighbours"
    ) == [(0, []), (0, [])]
    assert (
        score_toxicity(documents(spark, []), make_labels_df(spark, [(1, 1)])).count()
        == 0
    )
