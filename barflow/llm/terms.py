"""Term features for toxicity scoring: vocabulary selection from labelled texts, and term counting.

A term is a lower-case word or a word prefix ("idio*"), which generalizes a label to other forms of the word.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.tasks import slice_by_bytes
from barflow.session import checkpoint

PREFIX_LENGTHS = range(3, 9)

# A term must be this many times as common in toxic texts as in clean ones, and pass a G-test at about p = 0.0001.
MIN_LIFT = 10
MIN_EVIDENCE = 16

# A term is frequent in a text (the `stressed` column) if it repeats and makes up at least this fraction of the words.
# Few terms are ever frequent, so the second pass, which tests only those, can use a lower G-test threshold.
FREQUENT_TERM_RATIO = 0.005
MIN_SECOND_PASS_EVIDENCE = 12


class Term(NamedTuple):
    """A vocabulary term. If `only_stressed`, it also occurs in clean texts and counts only where it is frequent."""

    text: str
    only_stressed: bool = False


def _is_frequent(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return counts >= np.maximum(2, FREQUENT_TERM_RATIO * n_words)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into lower-case words. Return each token's text index and word id, and the word dictionary."""
    word_lists = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+")
    non_empty = pc.not_equal(word_lists.flatten(), "")
    words = word_lists.flatten().filter(non_empty).dictionary_encode()
    return (
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
        words.indices.to_numpy(),
        words.dictionary,
    )


def _iter_words_and_prefixes(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their prefixes of each length, with null for words that are too short."""
    yield words
    lengths = pc.utf8_length(words)
    for length in PREFIX_LENGTHS:
        eligible_words = pc.if_else(pc.greater_equal(lengths, length), words, None)
        yield pc.utf8_replace_slice(
            pc.utf8_slice_codeunits(eligible_words, 0, length), length, length, "*"
        )


def _count_pairs(
    docs: np.ndarray, terms: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (document, term) index pairs and their counts. Negative term indices are ignored."""
    pairs, counts = np.unique(
        docs[terms >= 0] * n_terms + terms[terms >= 0], return_counts=True
    )
    return *np.divmod(pairs, max(1, n_terms)), counts


def _label_counts(examples: DataFrame) -> DataFrame:
    """Return (term, stressed, toxic, clean): texts per label that contain a term or, if `stressed`, use it often."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span] for batch in batches for span in slice_by_bytes(batch["text"])
        ):
            toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
            token_docs, word_ids, words = _tokenize(chunk["text"])
            n_words = np.bincount(token_docs)
            for form in map(pc.dictionary_encode, _iter_words_and_prefixes(words)):
                n_terms = len(form.dictionary)
                docs, terms, tf = _count_pairs(
                    token_docs, form.indices.fill_null(-1).to_numpy()[word_ids], n_terms
                )
                for frequent_only, mask in [
                    (False, True),
                    (True, _is_frequent(tf, n_words[docs])),
                ]:
                    n_docs = [
                        np.bincount(
                            terms[mask & (toxic[docs] == label)], minlength=n_terms
                        )
                        for label in (1, 0)
                    ]
                    columns = [
                        form.dictionary,
                        pa.repeat(frequent_only, n_terms),
                        *n_docs,
                    ]
                    yield pa.record_batch(
                        columns, ["term", "stressed", "toxic", "clean"]
                    ).filter(sum(n_docs) > 0)

    counts = examples.mapInArrow(
        count_partition, "term string, stressed boolean, toxic long, clean long"
    )
    return counts.groupBy("term", "stressed").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _select_top_terms(
    counts: DataFrame, n_toxic: int, n_clean: int, min_evidence: float, limit: int
) -> list[Term]:
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)

    def cell_deviance(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, 2 * observed * F.ln(observed / expected)).otherwise(
            0.0
        )

    g_statistic = sum(
        cell_deviance(observed, total * pooled_rate)
        + cell_deviance(total - observed, total * (1 - pooled_rate))
        for observed, total in ((toxic, n_toxic), (clean, n_clean))
    )
    top_terms = (
        counts.filter(
            (toxic * n_clean >= MIN_LIFT * clean * n_toxic)
            & (g_statistic >= min_evidence)
        )
        .groupBy("term")
        .agg(
            F.max(g_statistic).alias("evidence"),
            F.bool_and("stressed").alias("only_stressed"),
        )
        .orderBy(F.desc("evidence"), "term")
        .limit(limit)
    )
    return [Term(row.term, row.only_stressed) for row in top_terms.collect()]


def select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[Term]:
    """Select the terms most strongly associated with the toxic label in (doc_id, text, toxic) rows.

    Common types of abuse mask the signal for rare ones, so a second pass runs on only the toxic texts that match no
    first-pass term. A tenth of `max_terms` is reserved for that pass.
    """
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not n_toxic or not n_clean:
        return []
    counts = checkpoint(_label_counts(examples).filter(F.col("toxic") > 1))
    terms = _select_top_terms(
        counts, n_toxic, n_clean, MIN_EVIDENCE, max_terms - max_terms // 10
    )

    toxic = examples.filter("toxic")
    unmatched = checkpoint(
        toxic.join(
            count_terms(toxic, terms).filter(F.size("terms") == 0),
            "doc_id",
            "left_semi",
        )
    )
    candidates = (
        _label_counts(unmatched)
        .filter("stressed")
        .drop("clean")
        .join(counts.drop("toxic"), ["term", "stressed"])
    )
    return terms + _select_top_terms(
        candidates,
        unmatched.count(),
        n_clean,
        MIN_SECOND_PASS_EVIDENCE,
        max_terms - len(terms),
    )


def count_terms(texts: DataFrame, vocabulary: Sequence[Term]) -> DataFrame:
    """Return (doc_id, n_words, terms, counts) for each (doc_id, text) row. `terms` holds sorted vocabulary indices."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = pa.array([term.text for term in vocabulary], pa.string())
        frequent_only = np.array([term.only_stressed for term in vocabulary], bool)
        for chunk in (
            batch[span] for batch in batches for span in slice_by_bytes(batch["text"])
        ):
            token_docs, word_ids, words = _tokenize(chunk["text"])
            term_ids = np.array(
                [
                    pc.index_in(form, vocab).fill_null(-1).to_numpy()
                    for form in _iter_words_and_prefixes(words)
                ]
            )
            hits = (term_ids >= 0).any(axis=0)[word_ids]
            matches = term_ids[:, word_ids[hits]]
            docs, terms, counts = _count_pairs(
                np.broadcast_to(token_docs[hits], matches.shape), matches, len(vocab)
            )
            n_words = np.bincount(token_docs, minlength=len(chunk))
            mask = ~frequent_only[terms] | _is_frequent(counts, n_words[docs])
            offsets = np.searchsorted(docs[mask], np.arange(len(chunk) + 1)).astype(
                np.int32
            )
            lists = [
                pa.ListArray.from_arrays(offsets, values[mask].astype(np.int32))
                for values in (terms, counts)
            ]
            yield pa.record_batch(
                [chunk["doc_id"], n_words, *lists],
                ["doc_id", "n_words", "terms", "counts"],
            )

    return texts.mapInArrow(
        count_partition,
        "doc_id long, n_words long, terms array<int>, counts array<int>",
    )
