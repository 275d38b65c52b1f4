"""Validate the built-in queries on the sample tables against SQL, the tokenizers library and held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from barflow.llm import queries, queries_sql
from tests.support import (
    assert_same_rows,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    "name", ["line_dedup", "embedding_dedup", "minhash_dedup", "quality_rules"]
)
def test_query_matches_reference_sql(spark, sample_market, name):
    expected = run_sql(getattr(queries_sql, name.upper()), sample_market).to_pylist()
    assert_same_rows(getattr(queries, name)(spark, sample_market), expected)


def test_toxicity_on_held_out_labels(spark, sample_market):
    labels = {row["doc_id"]: row["toxic"] for row in table(sample_market, "labels")}
    rows = collect_sorted_tuples(
        queries.toxicity(spark, sample_market), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _ in rows
    )
    confusion_matrix = Counter(
        (labels.get(doc_id), predicted)
        for doc_id, held_out, predicted in rows
        if held_out
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_source_mix_meets_targets(spark, sample_market):
    plan = queries.source_mix(spark, sample_market).toPandas()
    sources = plan.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert (plan.taken <= 2 * plan["size"]).all()


def test_html_extraction_returns_article_text(spark, sample_market):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = sorted(
        (row["page_id"], extract_article(row["html"]))
        for row in table(sample_market, "pages")
    )
    assert (
        collect_sorted_tuples(
            queries.html_extraction(spark, sample_market), "page_id", "text"
        )
        == expected
    )


def test_token_queries_match_tokenizers_library(spark, sample_market, library_ids):
    digests = []
    token_file_rows = []
    totals = Counter()
    offset = 0
    for doc in sorted(table(sample_market, "documents"), key=lambda doc: doc["doc_id"]):
        ids = np.array([*library_ids(doc["text"]), queries.END_ID], "<u4")
        hashes = [
            hashlib.sha256(data).hexdigest()
            for data in (ids[:-1], (doc["text"] or "").encode())
        ]
        digests.append((doc["doc_id"], len(ids) - 1, *hashes))
        token_file_rows.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        totals[doc["source"], doc["lang"]] += len(ids) - 1
        offset += len(ids)

    for query, expected in [
        (queries.bpe_round_trip, digests),
        (queries.token_files, token_file_rows),
    ]:
        result_df = query(spark, sample_market)
        assert collect_sorted_tuples(result_df, *result_df.columns) == expected
    count_rows = collect_records(queries.token_counts(spark, sample_market))
    assert {
        (row["source"], row["lang"]): row["n_tokens"] for row in count_rows
    } == totals
