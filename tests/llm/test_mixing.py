import random

import pytest

from barflow.llm import mixing
from barflow.llm.mixing import apply_mix, cyclic_weights, plan_mix
from tests.llm.support import documents, with_conflicting_columns
from tests.support import collect_sorted_tuples


def make_sized_document(doc_id, n_words: int, source) -> tuple:
    return doc_id, "word " * n_words, source


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark, [(0, "", source) for source in ["b", None, "😀", "B", "￮", "", "b"]]
    )
    weights = dict(
        collect_sorted_tuples(cyclic_weights(docs_df, (5, 2, 1)), "source", "weight")
    )
    assert weights == {"": 5, "B": 2, "b": 1, "￮": 5, "😀": 2, None: 1}


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    docs_df = documents(
        spark,
        [
            make_sized_document(1, 10, "a"),
            make_sized_document(2, 30, "b"),
            make_sized_document(3, 60, "c"),
            make_sized_document(4, 0, "d"),
        ],
    )
    plan_df = plan_mix(docs_df, cyclic_weights(docs_df, (5, 2, 1)), budget=1.5)
    assert collect_sorted_tuples(plan_df, "source", "target", "taken") == [
        ("a", 20, 20),
        ("b", 60, 60),
        ("c", 70, 60),
        ("d", 0, 0),
    ]


def test_source_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(mixing, "FAN_IN", 16)
    rng = random.Random(0)
    docs_df = documents(
        spark,
        [
            make_sized_document(doc_id, rng.randint(1, 40), rng.choice("aaabc"))
            for doc_id in range(2000)
        ],
    )
    weights_df = make_weights_df(spark, a=1.0, b=1.5, c=0.9)
    plan_pdf = plan_mix(docs_df, weights_df, budget=0.7).toPandas()
    source_totals = plan_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert ((source_totals.taken - source_totals.target).abs() <= 20).all()
    assert set(plan_pdf.copies) == {0, 1, 2}
    assert ((plan_pdf.copies - plan_pdf.target / plan_pdf.source_size).abs() < 1).all()
    repartitioned_plan_df = plan_mix(docs_df.repartition(7), weights_df, budget=0.7)
    assert collect_sorted_tuples(repartitioned_plan_df, "doc_id", "copies") == sorted(
        zip(plan_pdf.doc_id, plan_pdf.copies)
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    docs_df = documents(
        spark,
        [
            make_sized_document(doc_id, (1, 7, 30)[doc_id % 3], "a")
            for doc_id in range(12_000)
        ],
    )
    plan_pdf = plan_mix(docs_df, make_weights_df(spark, a=1.0), budget=0.3).toPandas()
    assert list(plan_pdf.groupby("size").copies.mean()) == pytest.approx(
        [0.3] * 3, abs=0.025
    )


def test_edge_case_rows(spark):
    rows = [
        make_sized_document(1, 5, None),
        make_sized_document(1, 5, None),
        make_sized_document(None, 3, "a"),
        make_sized_document(2, 200_000, "a"),
        (3, None, "a"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*rows, (4, "", "blank"), make_sized_document(5, 9, "unweighed")]
        )
    )
    plan_df = plan_mix(
        docs_df,
        cyclic_weights(docs_df, [1]).where("source is distinct from 'unweighed'"),
        budget=5.0,
    )
    expected = [
        (1, 10, 2),
        (2, 200_000, 2),
        (3, 0, 0),
        (4, 0, 0),
        (5, 9, 0),
        (None, 3, 2),
    ]
    assert collect_sorted_tuples(plan_df, "doc_id", "size", "copies") == expected
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_tuples(mixed_df, "doc_id")] == [
        1,
        1,
        1,
        1,
        2,
        2,
        None,
        None,
    ]


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        apply_mix(docs_df, plan_mix(docs_df, cyclic_weights(docs_df, [1]))).count() == 0
    )
