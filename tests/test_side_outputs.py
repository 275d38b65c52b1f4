"""Tests for job side outputs: quarantined records, reports and exports."""

import csv
from pathlib import Path
from urllib.parse import unquote

import pytest

from barflow import schemas
from barflow.plans import files, loading
from barflow.plans.datasets import assemble_training_frame
from barflow.plans.features import build_features
from barflow.plans.serving import feed_dashboard
from barflow.queries.workspace import RUN_TIME, QueryWorkspace
from barflow.sources import layouts
from barflow.sources.reports import get_published_path
from tests.support import (
    NAN,
    make_bars_df,
    day,
    make_download,
    frame,
    midnight,
    series,
    make_tickers_df,
    collect_sorted_tuples,
)


@pytest.fixture
def published(spark, tmp_path):
    return lambda name: spark.read.parquet(get_published_path(spark, tmp_path / name))


def test_quarantine_lists_all_violated_rules_per_record(spark, tmp_path, published):
    downloads = [
        make_download(1, "A", 0),
        make_download(2, " a", 0, high=9.0, volume=0),
        make_download(3, None, 1, NAN),
        *[make_download(4, "B", 0)] * 2,
    ]
    loading.check_quality(
        frame(spark, schemas.DOWNLOADS, downloads),
        tmp_path / "report",
        tmp_path / "quarantine",
    )
    assert collect_sorted_tuples(
        published("quarantine"), "arrival_id", "n_copies", "rules"
    ) == [
        (
            2,
            1,
            [
                "high_below_low",
                "close_outside_range",
                "volume_not_positive",
                "duplicate_key",
            ],
        ),
        (3, 1, ["missing_key", "missing_value"]),
        (4, 2, ["duplicate_key"]),
    ]


def test_history_load_preserves_existing_bars_unless_reset(spark, new_table):
    bars = new_table("bars", layouts.BARS)
    rejects = new_table("rejects", layouts.REJECTS)
    bars.append(make_bars_df(spark, series("A", [1.0]), series("OLD", [1.0])))
    history_df = frame(
        spark,
        schemas.DOWNLOADS,
        [
            make_download(1, "A", 0),
            make_download(2, "A", 1),
            make_download(3, "A", None),
        ],
    )

    loading.load_history(
        make_tickers_df(spark, "A"), history_df, bars, rejects, RUN_TIME
    )
    assert collect_sorted_tuples(bars.read(), "ticker", "close") == [
        ("A", 1),
        ("A", 10),
        ("OLD", 1),
    ]
    loading.load_history(
        make_tickers_df(spark, "A"), history_df, bars, rejects, RUN_TIME, reset=True
    )
    assert collect_sorted_tuples(bars.read(), "ticker", "close") == [
        ("A", 10),
        ("A", 10),
    ]
    assert collect_sorted_tuples(rejects.read(), "arrival_id", "reason") == [
        (3, "missing_key")
    ]


def test_repair_updates_and_timestamps_only_invalid_bars(spark, new_table, tmp_path):
    bars = new_table("bars", layouts.BARS)
    created_at = midnight(day(5))
    bars.append(
        make_bars_df(
            spark,
            series(
                "A",
                [9.0, NAN, 100.0],
                open=9.0,
                high=9.0,
                low=9.0,
                created_at=created_at,
            ),
        )
    )
    downloads = [
        make_download(1, "A", 0),
        make_download(2, "A", 1),
        make_download(3, "A", 1, NAN),
        make_download(4, "A", 2, volume=0),
    ]

    loading.repair_bars(
        frame(spark, schemas.DOWNLOADS, downloads), bars, tmp_path / "report", RUN_TIME
    )
    assert collect_sorted_tuples(
        bars.read(), "close", "created_at", "last_modified_at"
    ) == [
        (9, created_at, None),
        (10, created_at, RUN_TIME),
        (100, created_at, None),
    ]


def test_repair_skips_restated_tickers_and_returns_same_report_on_rerun(
    spark, new_table, tmp_path
):
    adjustment_factors = {"DIVIDEND": 0.97, "SAME": 1.0, "SPLIT": 0.5}
    stored_series = [
        series(ticker, [33.0, 34.0, 35.0], open=34.0, high=35.0, low=33.0)
        for ticker in adjustment_factors
    ]
    for ticker_bars in stored_series:
        ticker_bars[1]["volume"] = 0
    bars = new_table("bars", layouts.BARS)
    bars.append(make_bars_df(spark, *stored_series))
    fetched_bars = [
        (ticker, offset, factor * (33 + offset))
        for ticker, factor in adjustment_factors.items()
        for offset in range(3)
    ]
    downloads = [
        make_download(arrival_id, *bar, fetched_at=RUN_TIME)
        for arrival_id, bar in enumerate(fetched_bars)
    ]

    for _ in range(2):
        report_df = loading.repair_bars(
            frame(spark, schemas.DOWNLOADS, downloads),
            bars,
            tmp_path / "report",
            RUN_TIME,
        )
        actions = collect_sorted_tuples(report_df, "ticker", "action")
        assert actions == [
            ("DIVIDEND", "needs_reload"),
            ("SAME", "repaired"),
            ("SPLIT", "needs_reload"),
        ]
    middle_bar_volumes = collect_sorted_tuples(
        bars.read().filter("close = 34"), "ticker", "volume"
    )
    assert middle_bar_volumes == [("DIVIDEND", 0), ("SAME", 100), ("SPLIT", 0)]


def test_reload_after_upsert_and_compaction_leaves_quarantine_unchanged(
    spark, new_table
):
    bars = new_table("bars", layouts.BARS)
    rejects = new_table("rejects", layouts.REJECTS)
    downloads_df = frame(
        spark,
        schemas.DOWNLOADS,
        [make_download(1, "A", 0), make_download(2, "A", 0), make_download(3, " a", 1)],
    )
    loading.load_clean_bars(downloads_df, bars, rejects, RUN_TIME)
    loading.upsert_bars(
        frame(spark, schemas.DOWNLOADS, [make_download(2, "A", 1, 11.0)]),
        bars,
        RUN_TIME,
    )
    bars.compact()
    loading.load_clean_bars(downloads_df, bars, rejects, RUN_TIME)
    assert collect_sorted_tuples(rejects.read(), "arrival_id", "reason") == [
        (2, "duplicate_key")
    ]


def test_bars_and_tickers_without_features_are_reported(
    spark, new_table, tmp_path, published
):
    bars_df = make_bars_df(
        spark,
        series("A", [1.0, None]),
        series("VOID", [NAN]),
        series("UNLISTED", [NAN, 1.0]),
    )
    tickers_df = make_tickers_df(spark, "A", "VOID", "UNKNOWN")
    features_df = build_features(
        bars_df,
        new_table("features", layouts.FEATURES),
        tmp_path / "quarantine",
        tickers_df,
    )
    assemble_training_frame(
        tickers_df, bars_df, features_df, tmp_path / "frame", tmp_path / "report"
    )
    assert collect_sorted_tuples(published("frame"), "ticker", "date") == [
        ("A", day(0))
    ]
    assert collect_sorted_tuples(published("quarantine"), "ticker", "date") == [
        ("A", day(1)),
        ("VOID", day(0)),
    ]
    assert collect_sorted_tuples(published("report"), "ticker", "reason") == [
        ("UNKNOWN", "no_bars"),
        ("VOID", "no_features"),
    ]


def test_invalid_trades_are_quarantined_with_reason(spark, tmp_path, published):
    valid_trade = {"ticker": "A", "ts": RUN_TIME, "price": 1.0, "shares": 1}
    overrides = [{}, {"ts": None}, {"price": NAN}, {"shares": 0}]
    ticks = [
        valid_trade | override | {"tick_id": tick_id}
        for tick_id, override in enumerate(overrides)
    ]
    files.load_trades(
        frame(spark, schemas.RECEIVED_TRADES, ticks * 2),
        tmp_path / "bars",
        tmp_path / "quarantine",
    )
    reasons = collect_sorted_tuples(published("quarantine"), "tick_id", "reason")
    assert reasons == [(1, "missing_key"), (2, "bad_price"), (3, "bad_shares")]


def test_dashboard_reports_all_tickers_without_predictions(
    spark, awkward, tmp_path, published
):
    workspace = QueryWorkspace(spark, awkward)
    inputs = workspace.bars, workspace.read("model_versions"), workspace.calendar
    for _ in range(2):
        dashboard_df = feed_dashboard(*inputs, tmp_path / "served", tmp_path / "report")
    assert spark.read.parquet(str(tmp_path / "served")).count() == dashboard_df.count()
    reasons = dict(collect_sorted_tuples(published("report"), "ticker", "reason"))
    missing_predictions_df = workspace.bars.select("ticker").subtract(
        dashboard_df.filter("step = 5").select("ticker")
    )
    assert [(ticker,) for ticker in reasons] == collect_sorted_tuples(
        missing_predictions_df, "ticker"
    )
    assert (
        reasons.items()
        >= {
            "VOID": "too_few_closes",
            "AHEAD": "too_few_closes",
            "DEAR": "no_usable_model",
        }.items()
    )


def test_export_escapes_partition_paths_and_replaces_previous_export(spark, tmp_path):
    symbols = ["^IDX", "A-B", "A.B", "../UP", "A%2DB"]
    files.export_per_ticker(make_bars_df(spark, series("DELISTED", [1.0])), tmp_path)
    bars_df = make_bars_df(
        spark, *[series(symbol, [0.0001, NAN, None]) for symbol in symbols]
    )
    assert collect_sorted_tuples(
        files.export_per_ticker(bars_df, tmp_path), "n_rows"
    ) == [(3,)] * len(symbols)
    assert spark.read.csv(str(tmp_path), header=True).count() == bars_df.count()

    rows_by_partition = {
        unquote(file.parent.name): list(csv.reader(file.read_text().splitlines()))
        for file in Path(get_published_path(spark, tmp_path)).glob("*/*.csv")
    }
    assert rows_by_partition.keys() == {
        f"source_table={symbol.lower()}_daily_stock_data" for symbol in symbols
    }
    for header, *rows in rows_by_partition.values():
        assert header == ["date", "open", "high", "low", "close", "volume"]
        assert [row[0] for row in rows] == ["2024-01-01", "2024-01-02", "2024-01-03"]
        assert (float(rows[0][4]), rows[1][4], rows[2][4]) == (0.0001, "NaN", "")
