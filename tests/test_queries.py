"""Validate each query's results against its reference SQL."""

import pytest

from tests.awkward_market import write_tables
from tests.support import (
    QUERIES,
    REFERENCE_SQL,
    assert_same_rows,
    run_sql,
    get_selected_names,
    submit_queries,
)


@pytest.fixture(scope="module")
def results(pool, spark, market, request):
    return submit_queries(
        pool, spark, market, get_selected_names(request, test_query_agrees_with_its_sql)
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_agrees_with_its_sql(results, market, name):
    actual = results[name].result()
    expected = run_sql(REFERENCE_SQL[name], market)
    assert actual.schema.names == expected.schema.names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert expected.num_rows > 0
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.fixture(scope="module")
def results_of_nothing(pool, spark, tmp_path_factory, request):
    empty_dataset = write_tables(tmp_path_factory.mktemp("empty"), {})
    return submit_queries(
        pool,
        spark,
        empty_dataset,
        get_selected_names(request, test_query_gives_no_rows_for_empty_tables),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_gives_no_rows_for_empty_tables(results_of_nothing, name):
    assert results_of_nothing[name].result().num_rows == 0
