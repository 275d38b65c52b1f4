"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

With a full vocabulary, a text's nearest neighbours share its language and topic rather than its tone. The features are
therefore limited to discriminative terms (see `terms`), plus one dimension for text length, so that a single offensive
word carries less weight in a long text than in a short one. Document frequencies come from the whole corpus.

The examples are stored in a block-max index that is replicated to every worker. The distance-weighted vote of the
neighbours is calibrated to a probability with Platt scaling, fitted on the examples' leave-one-out predictions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barflow.llm.block_max import BlockMaxIndex, SparseVector
from barflow.llm.columns import sanitize_text
from barflow.llm.terms import Term, count_terms, select_discriminative_terms
from barflow.session import checkpoint

MAX_EXAMPLES = 30_000
MAX_TERMS = 4_000
NEIGHBOURS = 10

_LENGTH_WEIGHT = 0.5

# Added to the cosine distance, so that an exact match gets the highest weight but other neighbours still contribute.
_MIN_DISTANCE = 0.05
_EVIDENCE_TERMS = 5

_NEIGHBOUR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "similarity": pa.float64(), "toxic_share": pa.float64()}
)
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "score": pa.float64(),
        "neighbours": pa.list_(_NEIGHBOUR_TYPE),
        "terms": pa.list_(pa.string()),
    }
)


def _tfidf_vector(row: dict, idf: np.ndarray) -> SparseVector:
    """Build the L2-normalized sqrt(TF) * IDF vector of a `count_terms` row. The last dimension is the text length."""
    terms = np.array([*row["terms"], len(idf) - 1])
    weights = np.sqrt([*row["counts"], row["n_words"] + 1]) * idf[terms]
    return terms, weights / np.linalg.norm(weights)


class _KnnClassifier:
    """A k-NN classifier. Examples with identical vectors collapse into one point, identified by their smallest id."""

    def __init__(self, examples: list[dict], idf: np.ndarray, n_neighbours: int):
        groups: dict[bytes, list[dict]] = {}
        for example in sorted(examples, key=lambda example: example["doc_id"]):
            groups.setdefault(b"".join(_tfidf_vector(example, idf)), []).append(example)
        points = sorted(groups.values(), key=lambda group: group[0]["terms"])
        self._seats = n_neighbours
        self._vectors = [_tfidf_vector(group[0], idf) for group in points]
        self._doc_ids = np.array([group[0]["doc_id"] for group in points], np.int64)
        self._sizes = np.array([len(group) for group in points], np.int64)
        self._toxic = np.array(
            [sum(example["toxic"] for example in group) for group in points], np.int64
        )
        self._index = BlockMaxIndex(self._vectors, len(idf))

    def vote(
        self, vector: SparseVector, held_out: tuple[int, int] = (-1, 0)
    ) -> tuple[float, list[tuple]]:
        """Return the weighted toxic fraction and the neighbours, excluding one `held_out` (point, label) example."""
        points, similarity = self._index.search(vector, self._seats + 1)
        is_held_out = points == held_out[0]
        sizes = self._sizes[points] - is_held_out
        n_toxic = self._toxic[points] - is_held_out * held_out[1]
        n_votes = np.diff(np.minimum(np.cumsum(sizes), self._seats), prepend=0)
        in_top_k = n_votes > 0
        toxic_shares = n_toxic[in_top_k] / sizes[in_top_k]
        similarity = np.minimum(similarity[in_top_k], 1.0)
        weights = n_votes[in_top_k] / (1 - similarity + _MIN_DISTANCE)
        vote = np.average(toxic_shares, weights=weights) if in_top_k.any() else 0.0
        return vote, list(
            zip(
                self._doc_ids[points[in_top_k]].tolist(),
                similarity.tolist(),
                toxic_shares.tolist(),
            )
        )

    def trials(self) -> np.ndarray:
        """Return leave-one-out predictions as rows of (vote, label, number of examples)."""
        return np.array(
            [
                (self.vote(vector, (point, label))[0], label, count)
                for point, vector in enumerate(self._vectors)
                for label, count in enumerate(
                    (self._sizes[point] - self._toxic[point], self._toxic[point])
                )
                if count
            ]
        )


def _logistic(value):
    return (1 + np.tanh(value / 2)) / 2


def _fit_platt_scaling(predictions: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with smoothed labels by Newton's method. Return the slope and intercept of the log-odds."""
    votes, labels, counts = predictions.reshape(-1, 3).T
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    if not n_toxic:
        return 0.0, -np.inf
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    penalty = 1e-3 * np.eye(2)
    for _ in range(50):
        probs = _logistic(features @ coefs)
        gradient = features.T @ (counts * (probs - targets)) + penalty @ coefs
        coefs -= np.linalg.solve(
            features.T * (counts * probs * (1 - probs)) @ features + penalty, gradient
        )
    return tuple(coefs)


@dataclass(frozen=True)
class _ToxicityModel:
    vocabulary: list[Term]
    idf: np.ndarray
    jury: _KnnClassifier
    slope: float
    intercept: float

    def judge(self, row: dict) -> dict:
        terms, weights = vector = _tfidf_vector(row, self.idf)
        vote, neighbours = self.jury.vote(vector)
        top_terms = terms[np.argsort(-weights[:-1], kind="stable")[:_EVIDENCE_TERMS]]
        score = _logistic(self.slope * vote + self.intercept)
        return {
            "score": score,
            "neighbours": neighbours,
            "terms": [self.vocabulary[term].text for term in top_terms],
        }


def _score(
    batches: Iterator[pa.RecordBatch], model: _ToxicityModel
) -> Iterator[pa.RecordBatch]:
    # Most texts contain no vocabulary terms and so share the same vector; score it only once.
    default = model.judge({"terms": [], "counts": [], "n_words": 0})
    for batch in batches:
        rows = [
            {"doc_id": row["doc_id"]} | (model.judge(row) if row["terms"] else default)
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _SCORES_SCHEMA)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents deterministically by the hash of their id, returning (doc_id, text, toxic)."""
    labels = labels.select(
        F.col("doc_id").cast("long"), (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    sampled = (
        # Pre-filter to about twice the sample size before sorting.
        labels.where(sample_key < 2 * max_examples / max(1, labels.count()))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    return (
        texts.join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )


def _compute_idf(term_counts: DataFrame, n_terms: int) -> np.ndarray:
    doc_freqs = np.zeros(n_terms)
    for term, n_texts in (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_freqs[term] = n_texts
    return np.append(
        1 + np.log((1 + term_counts.count()) / (1 + doc_freqs)), _LENGTH_WEIGHT
    )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    n_neighbours: int = NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Return doc_id, a `score` in [0, 1], and the supporting `neighbours` and top `terms` for each (doc_id, text) row.

    `labels` (doc_id, toxic) covers a subset of the documents. The model size is bounded by `max_examples` training
    examples and `max_terms` terms. Each text is scored in full, using only its words. A training example is its own
    neighbour, so evaluate accuracy on documents held out of `labels`.

    Null or empty text scores like any text with no vocabulary terms. Label rows with a null or an unknown id are
    ignored, and conflicting labels resolve to toxic. Examples with identical vectors pool their votes. Duplicate rows
    and null ids are scored normally. If there are no toxic examples, all scores are 0. Empty input gives empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    examples = checkpoint(_sample_examples(texts, labels, max_examples))
    vocabulary = select_discriminative_terms(examples, max_terms)
    term_counts = checkpoint(count_terms(texts, vocabulary))
    idf = _compute_idf(term_counts, len(vocabulary))

    training_df = count_terms(examples, vocabulary).join(
        examples.drop("text"), "doc_id"
    )
    classifier = _KnnClassifier(
        [row.asDict() for row in training_df.collect()], idf, n_neighbours
    )
    model = _ToxicityModel(
        vocabulary, idf, classifier, *_fit_platt_scaling(classifier.trials())
    )
    return term_counts.mapInArrow(
        partial(_score, model=model), from_arrow_schema(_SCORES_SCHEMA)
    )
