"""Check that approximate queries match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from barflow.operators import similar_tickers
from barflow.operators.similar_tickers import find_correlated_pairs
from barflow.queries.exploration_sql import (
    EXACT_CORRELATED_PAIRS,
    EXACT_DOWNLOAD_COVERAGE,
    EXACT_SORTED_MEASURES,
)
from barflow.queries.indicators_sql import EXACT_LATEST_EMA
from barflow.queries.operations_sql import EXACT_DRIFT_DISTANCE
from tests.support import (
    QUERIES,
    make_bars_df,
    day,
    run_sql,
    series,
    submit_queries,
    collect_sorted_tuples,
)

PERCENTILES = [1, 25, 50, 75, 99]


@pytest.fixture(scope="module")
def results(pool, spark, market):
    return submit_queries(
        pool, spark, market, [name for name in QUERIES if name.startswith("approx_")]
    )


def index_by_key(table: pa.Table, *key_columns: str) -> dict[tuple, dict]:
    rows = {
        tuple(row[column] for column in key_columns): row for row in table.to_pylist()
    }
    assert len(rows) == len(table) > 0
    return rows


def test_quantiles_are_observed_values_within_rank_tolerance(results, market):
    estimates = index_by_key(
        results["approx_price_quantiles"].result(), "year", "measure", "percent"
    )
    exact = index_by_key(run_sql(EXACT_SORTED_MEASURES, market), "year", "measure")
    assert estimates.keys() == {
        (*key, percent) for key in exact for percent in PERCENTILES
    }
    for (year, measure, percent), row in estimates.items():
        values = exact[year, measure]["ascending"]
        min_rank = bisect_left(values, row["estimate"]) + 1
        max_rank = bisect_right(values, row["estimate"])
        rank_tolerance = 0.002 * len(values) + 1
        assert row["n_values"] == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= len(values) * percent / 100
            <= max_rank + rank_tolerance
        )


def test_distinct_counts_are_within_five_percent(results, market):
    estimates = index_by_key(results["approx_download_coverage"].result(), "month")
    exact = index_by_key(run_sql(EXACT_DOWNLOAD_COVERAGE, market), "month")
    assert estimates.keys() == exact.keys()
    for month, row in estimates.items():
        assert row["n_rows"] == exact[month]["n_rows"]
        for name in ("n_tickers", "n_bars"):
            assert row[name] == pytest.approx(exact[month][name], rel=0.05, abs=2)


def test_drift_distances_are_within_tolerance(results, market):
    estimates = index_by_key(
        results["approx_drift_distance"].result(),
        "feature",
        "month_start",
        "n_base",
        "n_month",
    )
    exact = index_by_key(
        run_sql(EXACT_DRIFT_DISTANCE, market),
        "feature",
        "month_start",
        "n_base",
        "n_month",
    )
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        assert row["distance"] == pytest.approx(exact[key]["distance"], abs=0.005)


def test_latest_ema_truncation_error_is_within_tolerance(results, market):
    estimates = index_by_key(
        results["approx_latest_ema"].result(), "ticker", "date", "close"
    )
    exact = index_by_key(run_sql(EXACT_LATEST_EMA, market), "ticker", "date", "close")
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        for name in ("EMA_10", "EMA_12", "EMA_26"):
            assert row[name] == pytest.approx(
                exact[key][name], abs=1e-6 * exact[key]["greatest_close"]
            )
        assert row["MACD"] == row["EMA_12"] - row["EMA_26"]


def test_correlated_pairs_have_no_false_positives_and_high_recall(results, market):
    actual = index_by_key(
        results["approx_correlated_pairs"].result(), "ticker_a", "ticker_b", "n_days"
    )
    exact = index_by_key(
        run_sql(EXACT_CORRELATED_PAIRS, market), "ticker_a", "ticker_b", "n_days"
    )
    assert actual.keys() <= exact.keys()
    assert len(actual) >= int(0.9 * len(exact))
    for pair, row in actual.items():
        assert row["correlation"] == pytest.approx(exact[pair]["correlation"], abs=1e-9)


def test_finds_near_threshold_pairs_among_many_tickers(spark):
    rng = np.random.default_rng(3)
    sectors = np.repeat(rng.standard_normal((200, 120)), 3, axis=0)
    returns = 0.01 * (
        np.sqrt(0.81) * sectors + np.sqrt(0.19) * rng.standard_normal(sectors.shape)
    )
    closes = np.cumprod(1 + np.pad(returns, [(0, 0), (1, 0)]), axis=1)
    bars = make_bars_df(
        spark,
        *[
            series(f"T{i:03}", ticker_closes.tolist())
            for i, ticker_closes in enumerate(closes)
        ],
    )

    corr_matrix = np.corrcoef(returns)
    exact = {
        (f"T{a:03}", f"T{b:03}")
        for a, b in combinations(range(len(closes)), 2)
        if corr_matrix[a, b] >= 0.8
    }
    actual = set(
        collect_sorted_tuples(
            find_correlated_pairs(bars, day(0)), "ticker_a", "ticker_b"
        )
    )
    assert len(exact) > 300
    assert actual <= exact
    assert len(actual) >= 0.95 * len(exact)


def test_high_recall_with_few_candidates_for_new_listings_delistings_and_halts(
    spark, monkeypatch
):
    rng, n_days = np.random.default_rng(4), 125
    full_returns = rng.standard_normal((700, n_days))
    partial_returns = np.sqrt(0.7) * full_returns[:66] + np.sqrt(
        0.3
    ) * rng.standard_normal((66, n_days))
    for i, ticker_returns in enumerate(partial_returns):
        gap_length = n_days - 60 - i % 11
        gap_start = [0, n_days - gap_length, rng.integers(5, n_days - gap_length - 5)][
            i % 3
        ]
        ticker_returns[gap_start : gap_start + gap_length] = np.nan
    returns = 0.01 * np.vstack([full_returns, partial_returns])
    closes = np.nancumprod(1 + np.pad(returns, [(0, 0), (1, 0)]), axis=1)
    closes[:, 1:][np.isnan(returns)] = np.nan
    bars = make_bars_df(
        spark,
        *[
            series(f"T{i:03}", ticker_closes.tolist())
            for i, ticker_closes in enumerate(closes)
        ],
    )

    candidate_dfs = []
    verify_fn = similar_tickers._true_correlations
    monkeypatch.setattr(
        similar_tickers,
        "_true_correlations",
        lambda *args: candidate_dfs.append(args[0]) or verify_fn(*args),
    )
    actual = set(
        collect_sorted_tuples(
            find_correlated_pairs(bars, day(0)), "ticker_a", "ticker_b"
        )
    )
    exact = list(
        zip(
            *np.nonzero(np.triu(pd.DataFrame(returns.T).corr(min_periods=60) >= 0.8, 1))
        )
    )
    for gap_type in range(3):
        hits = [
            (f"T{a:03}", f"T{b:03}") in actual for a, b in exact if a % 3 == gap_type
        ]
        assert len(hits) > 10 and np.mean(hits) >= 0.9
    assert candidate_dfs[0].count() < 0.05 * len(returns) ** 2 / 2


def make_pairs_with_gaps(spark, n_pairs: int):
    """Generate ticker pairs near the correlation threshold, with a long gap in every fourth pair.

    Return the bars and two sets of ground-truth pairs: those with a gap and those without.
    """
    rng, n_days = np.random.default_rng(5), 125
    returns = np.repeat(rng.standard_normal((n_pairs, n_days)), 2, axis=0)
    returns = 0.01 * (
        np.sqrt(0.82) * returns + np.sqrt(0.18) * rng.standard_normal(returns.shape)
    )
    for ticker_returns in returns[::8]:
        gap_length = rng.integers(10, 66)
        ticker_returns[rng.integers(0, n_days - gap_length + 1) :][:gap_length] = np.nan
    closes = np.nancumprod(1 + np.pad(returns, [(0, 0), (1, 0)]), axis=1)
    closes[:, 1:][np.isnan(returns)] = np.nan
    bars = make_bars_df(
        spark,
        *[
            series(f"T{i:04}", ticker_closes.tolist())
            for i, ticker_closes in enumerate(closes)
        ],
    )
    exact = np.argwhere(np.triu(pd.DataFrame(returns.T).corr(min_periods=60) >= 0.8, 1))
    return bars, [
        {(f"T{a:04}", f"T{b:04}") for a, b in exact if (a % 8 == 0) == has_gap}
        for has_gap in (True, False)
    ]


def test_shuffle_replication_stays_bounded_with_halted_tickers(spark, monkeypatch):
    hashed_dfs = []
    candidates_fn = similar_tickers._candidates
    monkeypatch.setattr(
        similar_tickers,
        "_candidates",
        lambda *args: hashed_dfs.append(args[0]) or candidates_fn(*args),
    )
    find_correlated_pairs(make_pairs_with_gaps(spark, 100)[0], day(0))
    assert (
        sum(
            len(np.hstack(buckets))
            for (buckets,) in collect_sorted_tuples(hashed_dfs[0], "buckets")
        )
        <= 20 * 200
    )


def test_finds_pairs_across_many_buckets_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(similar_tickers, "_TICKERS_PER_BUCKET", 10)
    monkeypatch.setattr(similar_tickers, "_TILE_ROWS", 12)
    bars, exact_pair_sets = make_pairs_with_gaps(spark, 500)
    actual = collect_sorted_tuples(
        find_correlated_pairs(bars, day(0)), "ticker_a", "ticker_b"
    )
    assert len(set(actual)) == len(actual) and set(actual) <= set.union(
        *exact_pair_sets
    )
    for exact in exact_pair_sets:
        assert len(exact) > 50 and len(exact & set(actual)) >= 0.9 * len(exact)


def test_no_pairs_without_enough_returns(spark):
    assert (
        find_correlated_pairs(
            make_bars_df(spark, series("SHORT", [1.0, 2.0, 1.5])), day(0)
        ).count()
        == 0
    )
