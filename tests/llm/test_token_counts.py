from dataclasses import replace

import pytest

from barflow.llm.token_counts import TokenLedger, count_tokens
from barflow.sources.tables import Table
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import collect_sorted_tuples

COUNTS_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer string, n_tokens long"
)
INITIAL_COUNTS = [
    (1, "web", "en", "v1", 10),
    (2, "web", "en", "v1", 20),
    (3, "books", "de", "v1", 30),
    (3, "books", "de", "v2", 3),
]


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, tmp_path)


def totals(ledger: TokenLedger) -> list[tuple]:
    return collect_sorted_tuples(
        ledger.totals(), "source", "lang", "tokenizer", "n_documents", "n_tokens"
    )


def ids(spark, *doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_totals_reflect_inserts_updates_and_deletes(spark, ledger, either_join):
    ledger.commit(0, spark.createDataFrame(INITIAL_COUNTS, COUNTS_SCHEMA))
    upserts = [
        (1, "web", "en", "v1", 15),
        (3, "web", "en", "v1", 31),
        (4, "web", "fr", "v1", 7),
    ]
    ledger.commit(
        1,
        spark.createDataFrame(upserts, COUNTS_SCHEMA),
        deleted=ids(spark, 2, 2, 99, None),
    )
    assert totals(ledger) == [
        ("books", "de", "v2", 1, 3),
        ("web", "en", "v1", 2, 46),
        ("web", "fr", "v1", 1, 7),
    ]

    ledger.commit(
        2,
        spark.createDataFrame([(4, "web", "fr", "v2", 8)], COUNTS_SCHEMA),
        deleted=ids(spark, 2, 3, 4),
    )
    assert totals(ledger) == [("web", "en", "v1", 1, 15), ("web", "fr", "v2", 1, 8)]
    assert collect_sorted_tuples(ledger.documents(), "doc_id", "n_tokens") == [
        (1, 15),
        (4, 8),
    ]


def test_commit_is_idempotent_after_failure_or_later_batches(
    spark, ledger, monkeypatch
):
    ledger.commit(0, spark.createDataFrame(INITIAL_COUNTS, COUNTS_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "catch_up", lambda *_: 1 / 0)
        ledger.commit(1, deleted=ids(spark, 3))
    ledger.commit(1, deleted=ids(spark, 3))
    ledger.commit(0, spark.createDataFrame(INITIAL_COUNTS, COUNTS_SCHEMA))
    assert totals(ledger) == [("web", "en", "v1", 2, 30)]


def test_edge_case_rows(spark, ledger, tokenizer, library_ids):
    long_text = generate_text(0, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "one two"),
        (3, "one two"),
        (3, "one"),
        (None, "one"),
        (None, "one"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (4, long_text, "books", "en")])
    )
    ledger.commit(0, count_tokens(docs, tokenizer))
    expected = [
        ("books", "en", tokenizer.version, 1, len(library_ids(long_text))),
        (None, None, tokenizer.version, 5, 4),
    ]
    assert totals(ledger) == expected


def test_empty_batches(spark, ledger, tokenizer):
    ledger.commit(0, count_tokens(documents(spark, []), tokenizer))
    ledger.commit(1)
    assert totals(ledger) == []


def test_tokenizer_version_changes_with_definition(tokenizer):
    assert (
        replace(tokenizer, definition=tokenizer.definition + " ").version
        != tokenizer.version
    )
