"""Check that I/O for merges, morning runs and micro-batches scales with the changed data, not the table size."""

from datetime import date
from pathlib import Path

import pytest

from barflow import schemas
from barflow.functions.trading_days import TradingCalendar
from barflow.operators.features import compute_features
from barflow.plans import loading, morning
from barflow.plans.features import refresh_features
from barflow.queries.workspace import RUN_TIME
from barflow.sources import layouts
from barflow.streaming import monitors
from barflow.streaming import bars as bar_streams
from barflow.streaming.running import read_landing, run_stream
from tests.support import (
    NAN,
    assert_same_rows,
    make_bars_df,
    day,
    make_download,
    frame,
    midnight,
    series,
    make_tickers_df,
    collect_sorted_tuples,
)

DAYS = {year: (date(year, 3, 1) - day(0)).days for year in (1980, 2000, 2024)}


@pytest.fixture
def bars(spark, new_table):
    """Create a table of three tickers, each with two bars in each of three years."""
    table = new_table("bars", layouts.BARS)
    prices = dict.fromkeys(["open", "high", "low"], 10.0)
    table.append(
        make_bars_df(
            spark,
            *[
                series(ticker, [10.0] * 2, day_offset, **prices)
                for ticker in "ABC"
                for day_offset in DAYS.values()
            ]
        )
    )
    return table


def downloads(spark, *bars):
    return frame(
        spark,
        schemas.DOWNLOADS,
        [make_download(arrival_id, *bar) for arrival_id, bar in enumerate(bars)],
    )


def summarize_last_write(table) -> list[tuple]:
    """Return row counts by ticker and year for the table's latest write."""
    df = table.spark.read.parquet(table.writes()[-1].path)
    return collect_sorted_tuples(
        df.selectExpr("ticker", "year(date) AS year").groupBy("ticker", "year").count(),
        "*",
    )


def test_upsert_writes_only_changed_partitions(spark, bars):
    feed = downloads(
        spark, ("A", DAYS[1980], 11.0), ("B", DAYS[2024], 12.0), ("C", DAYS[2000], 10.0)
    )
    for _ in range(2):
        loading.upsert_bars(feed, bars, RUN_TIME)
    assert len(bars.writes()) == 2
    assert summarize_last_write(bars) == [("A", 1980, 2), ("B", 2024, 2)]
    assert collect_sorted_tuples(bars.read(), "close") == [(10,)] * 16 + [(11,), (12,)]


def test_reload_clears_months_missing_from_download(spark, bars):
    loading.reload_tickers(
        make_tickers_df(spark, "A", "B"),
        downloads(spark, ("A", DAYS[2000], 5.0)),
        bars,
        RUN_TIME,
    )
    assert summarize_last_write(bars) == [("A", 2000, 1)]
    assert collect_sorted_tuples(bars.read().groupBy("ticker").count(), "*") == [
        ("A", 1),
        ("B", 6),
        ("C", 6),
    ]


def test_refresh_writes_only_affected_ticker_from_changed_month_onward(
    spark, bars, new_table
):
    features = new_table("features", layouts.FEATURES)
    features.append(compute_features(bars.read()))
    loading.upsert_bars(downloads(spark, ("B", DAYS[2000] + 1, 11.0)), bars, RUN_TIME)
    refresh_features(
        bars.read(), features, bars.read().dropna(subset="last_modified_at")
    )
    assert summarize_last_write(features) == [("B", 2000, 2), ("B", 2024, 2)]
    assert_same_rows(features.read(), compute_features(bars.read()))


def test_micro_batch_rewrites_only_affected_tickers(spark, new_table, tmp_path):
    latest_closes = new_table("served", bar_streams.LATEST_CLOSES)
    for batch in ([(ticker, 0) for ticker in "ABC"], [("B", 1)]):
        downloads(spark, *batch).write.parquet(str(tmp_path / "feed"), mode="append")
        feed = read_landing(spark, tmp_path / "feed", schemas.DOWNLOADS)
        run_stream(
            bar_streams.keep_latest_closes(feed, latest_closes), tmp_path / "progress"
        )
    assert collect_sorted_tuples(
        spark.read.parquet(latest_closes.writes()[-1].path), "ticker"
    ) == [("B",)]
    assert collect_sorted_tuples(latest_closes.read(), "ticker", "n_bars") == [
        ("A", 1),
        ("B", 2),
        ("C", 1),
    ]


def test_unmatched_prediction_is_not_rewritten(spark, new_table, tmp_path):
    names = ["SEEN_CLOSES", "OPEN_PREDICTIONS", "FORECAST_ERRORS"]
    seen_closes, pending, errors = (
        new_table(name, getattr(monitors, name)) for name in names
    )
    calendar = TradingCalendar.from_table(frame(spark, schemas.HOLIDAYS, []))
    for day_offset in (0, 7):
        forecast = {
            "forecast_id": day_offset,
            "ticker": "A",
            "as_of": day(day_offset),
            "predicted": [11.0, 12.0],
        }
        closes = make_bars_df(spark, series("A", [10.0], 8))
        inputs = {
            "forecasts": frame(spark, schemas.FORECASTS, [forecast]),
            "closes": closes,
        }
        for name, df in inputs.items():
            df.write.parquet(str(tmp_path / name), mode="append")
        streams = [
            read_landing(spark, tmp_path / name, df.schema)
            for name, df in inputs.items()
        ]
        run_stream(
            monitors.monitor_forecasts(
                *streams, calendar, seen_closes, pending, errors
            ),
            tmp_path / "progress",
        )
    assert collect_sorted_tuples(errors.read(), "target_date", "error") == [(day(8), 1)]
    assert collect_sorted_tuples(pending.read(), "target_date") == [
        (day(1),),
        (day(2),),
        (day(9),),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(pending.writes()[-1].path), "target_date"
    ) == [(day(9),)]


@pytest.fixture
def outputs(new_table) -> dict:
    names = ["latest_dates", "features", "tails", "unusable_bars"]
    layouts_by_name = {name: getattr(layouts, name.upper()) for name in names}
    layouts_by_name |= {"training": layouts.TRAINING_FRAME, "log": layouts.RUN_LOG}
    return {name: new_table(name, layout) for name, layout in layouts_by_name.items()}


@pytest.fixture
def run_morning(spark, bars, outputs):
    def run(day_offset: int, *quotes, listed=("A", "B", "NEW", "UNKNOWN")):
        feed = downloads(
            spark, *[(ticker, day_offset - 1, close) for ticker, close in quotes]
        )
        return morning.run_morning(
            make_tickers_df(spark, *listed),
            feed,
            feed,
            bars,
            **outputs,
            run_time=midnight(day(day_offset))
        )

    return run


def test_second_morning_run_does_not_read_history(bars, outputs, run_morning):
    run_morning(100, ("A", 17.0), ("B", NAN))
    # Intentionally corrupt the historical files so that any attempt to read them fails.
    for table in (bars, outputs["features"]):
        for file in Path(table.writes()[0].path).rglob("*.parquet"):
            file.write_text("unreadable")
    result_df = run_morning(101, ("A", 11.0), ("B", 17.0), ("NEW", 3.0))
    assert collect_sorted_tuples(result_df, "ticker", "SMA_20") == [
        ("A", 11),
        ("B", 11),
        ("NEW", 3),
    ]


def test_newly_listed_ticker_is_backfilled_from_history(bars, outputs, run_morning):
    run_morning(100, ("A", 17.0))
    run_morning(101, ("C", 17.0), listed="ABC")
    assert_same_rows(outputs["features"].read(), compute_features(bars.read()))
