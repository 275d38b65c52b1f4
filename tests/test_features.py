"""Tests for feature computation on hand-checkable series, very long series and incremental daily runs."""

from datetime import timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow import schemas
from barflow.operators.ema import decay_factor, with_emas
from barflow.operators.features import compute_features
from barflow.operators.series import DAILY
from barflow.plans.features import append_features, extend_features, refresh_features
from barflow.plans.morning import run_morning
from barflow.sources import layouts
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_bars_df,
    day,
    make_download,
    frame,
    midnight,
    collect_records,
    series,
    make_tickers_df,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def by_hand(spark):
    """Return a function that looks up a ticker's values for a feature column, in date order."""
    volume_bars = [
        bar | {"volume": volume}
        for bar, volume in zip(series("VOLUME", [1.0] * 5), [100, 0, 100, 150, None])
    ]
    rising_bars = series("RISING", [10.0, 11.0, 12.0])
    faulty_bars = series("FAULTY", [None, 10.0, NAN, 11.0, -INF, 12.0])
    rows = collect_records(
        compute_features(
            make_bars_df(
                spark, rising_bars, faulty_bars, series("FLAT", [0.1] * 50), volume_bars
            )
        ).sort("date")
    )
    return lambda ticker, column: [
        row[column] for row in rows if row["ticker"] == ticker
    ]


@pytest.mark.parametrize("ticker", ["RISING", "FAULTY"])
def test_partial_windows_use_available_finite_closes(by_hand, ticker):
    assert by_hand(ticker, "EMA_10") == pytest.approx([10, 10.181818, 10.512397])
    assert by_hand(ticker, "SMA_20") == [10, 10.5, 11]
    assert by_hand(ticker, "STD_20") == pytest.approx([None, 0.5**0.5, 1])
    assert by_hand(ticker, "Lower_Band") == pytest.approx([None, 10.5 - 2**0.5, 9])


def test_constant_series_has_exactly_zero_std_and_macd(by_hand):
    assert set(by_hand("FLAT", "EMA_26")) == {0.1}
    assert set(by_hand("FLAT", "MACD")) == {0.0}
    assert set(by_hand("FLAT", "STD_20")) == {None, 0.0}


def test_volume_change_is_null_after_zero_or_for_null_volume(by_hand):
    assert by_hand("VOLUME", "Volume_Change_Perc") == [None, -100, None, 50, None]


def test_emas_of_any_span_stay_accurate_on_long_series(spark):
    closes = np.exp(np.cumsum(np.random.default_rng(0).normal(0, 0.02, 20_000)))
    closes[::997] *= 100
    spans = {
        f"span_{i}": span for i, span in enumerate([1, 1.001, 2, 10, 26, 200, 50_000])
    }
    emas = (
        with_emas(
            make_bars_df(spark, series("LONG", closes.tolist())), DAILY, "close", spans
        )
        .sort("date")
        .toArrow()
    )
    for name, span in spans.items():
        expected = accumulate(
            closes, lambda ema, close, alpha=2 / (span + 1): ema + (close - ema) * alpha
        )
        np.testing.assert_allclose(emas[name], list(expected), rtol=1e-11)


def test_decay_factor_rejects_span_below_one():
    with pytest.raises(ValueError, match="at least 1"):
        decay_factor(0.5)


def make_random_closes(length: int, seed: int) -> list[float]:
    return (50 + np.random.default_rng(seed).random(length)).tolist()


def test_refresh_applies_revisions_skipped_by_append_and_later_increments_use_them(
    spark, new_table
):
    features = new_table("features", layouts.FEATURES)
    tails = new_table("tails", layouts.FEATURES)
    closes = make_random_closes(90, 1)
    other_bars = series("OTHER", make_random_closes(90, 2), -50)
    is_stored = F.col("date") < day(30)
    original_df = make_bars_df(spark, series("REVISED", closes, -50), other_bars)
    extend_features(original_df.filter(F.col("date") < day(20)), features, tails)
    extend_features(original_df.filter(is_stored), features, tails)

    revised_df = make_bars_df(
        spark,
        series("REVISED", [*closes[:55], NAN, 99.0, *closes[57:]], -50),
        other_bars,
    )
    assert (
        collect_records(append_features(revised_df.filter(is_stored), features)) == []
    )

    changes_df = frame(spark, schemas.CHANGES, [{"ticker": "REVISED", "date": day(5)}])
    refreshed_df = refresh_features(revised_df.filter(is_stored), features, changes_df)
    assert collect_sorted_tuples(refreshed_df, "ticker", "date") == [
        ("REVISED", day(offset)) for offset in range(6, 30)
    ]
    extend_features(revised_df.filter(~is_stored), features, tails)
    assert_same_rows(features.read(), compute_features(revised_df))


def test_second_morning_run_extends_known_tickers_and_backfills_others(
    spark, new_table
):
    tables = {
        "bars": new_table("bars", layouts.BARS),
        "features": new_table("features", layouts.FEATURES),
        "latest_dates": new_table("latest_dates", layouts.LATEST_DATES),
        "tails": new_table("tails", layouts.TAILS),
        "training": new_table("training", layouts.TRAINING_FRAME),
        "unusable_bars": new_table("unusable_bars", layouts.UNUSABLE_BARS),
        "log": new_table("log", layouts.RUN_LOG),
    }
    tables["bars"].append(
        make_bars_df(
            spark,
            *[
                series(ticker, make_random_closes(30, 1))
                for ticker in ("OLD", "FAULTY", "RELISTED")
            ],
        )
    )
    fetched_bars = [
        (ticker, offset, NAN if (ticker, offset) == ("FAULTY", 30) else 20.0 + offset)
        for offset in (30, 31, 32)
        for ticker in ("OLD", "FAULTY", "RELISTED")
    ]
    feed_df = frame(
        spark,
        schemas.DOWNLOADS,
        [
            make_download(arrival_id, *bar)
            for arrival_id, bar in enumerate(fetched_bars)
        ],
    )
    history_df = frame(
        spark,
        schemas.DOWNLOADS,
        [make_download(offset, "NEW", offset, 5.0 + offset) for offset in (30, 31)],
    )

    for run_day, listed_tickers in {
        31: ["OLD", "FAULTY"],
        32: ["OLD", "FAULTY", "RELISTED", "NEW", "UNKNOWN"],
    }.items():
        run_time = midnight(day(run_day)) + timedelta(hours=7)
        result_df = run_morning(
            make_tickers_df(spark, *listed_tickers),
            feed_df,
            history_df,
            run_time=run_time,
            **tables,
        )

    assert_same_rows(tables["features"].read(), compute_features(tables["bars"].read()))
    new_days = {"FAULTY": [31], "NEW": [30, 31], "OLD": [31], "RELISTED": [30, 31]}
    assert collect_sorted_tuples(result_df, "ticker", "date") == [
        (ticker, day(offset)) for ticker in new_days for offset in new_days[ticker]
    ]
    assert collect_sorted_tuples(tables["unusable_bars"].read(), "ticker", "date") == [
        ("FAULTY", day(30))
    ]
    # FAULTY had no valid new bar in the first run, and NEW had no stored bars for the incremental load to extend.
    assert collect_sorted_tuples(
        tables["log"].read().filter("status NOT IN ('Started', 'Success')"),
        "ticker",
        "step",
        "status",
    ) == [
        ("FAULTY", "ingestion", "Empty"),
        ("NEW", "sourcing", "Failed"),
        *[
            ("UNKNOWN", step, "Failed")
            for step in ("features", "ingestion", "sourcing")
        ],
    ]
