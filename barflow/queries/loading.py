"""Ingestion and export queries for the bar table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barflow import schemas
from barflow.operators import increments
from barflow.operators.downloads import get_downloads_between
from barflow.plans import files, loading
from barflow.queries.workspace import RUN_TIME, QueryWorkspace
from barflow.sources import layouts


def full_history_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the listed tickers' downloads into a new bar table, deduplicating by earliest arrival."""
    workspace = QueryWorkspace(spark, sf_dir)
    bars_table = workspace.table("bars", layouts.BARS)
    rejects_table = workspace.table("rejects", layouts.REJECTS)
    loading.load_history(
        workspace.tickers,
        workspace.read("history_bars"),
        bars_table,
        rejects_table,
        RUN_TIME,
        reset=True,
    )
    return bars_table.read().drop("arrival_id")


def ticker_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite each listed ticker's history with its latest download and return the bar table."""
    workspace = QueryWorkspace(spark, sf_dir)
    bars_table = workspace.copy("stored_bars", layouts.BARS)
    loading.reload_tickers(
        workspace.tickers, workspace.read("history_bars"), bars_table, RUN_TIME
    )
    return bars_table.read().drop("arrival_id")


def daily_bar_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily incremental load and return the bar table."""
    workspace = QueryWorkspace(spark, sf_dir)
    bars_table = workspace.copy("stored_bars", layouts.BARS)
    feed = workspace.read("feed_bars")
    history = workspace.read("history_bars")
    loading.append_daily_bars(
        workspace.tickers, feed, history, bars_table, workspace.path("status"), RUN_TIME
    )
    return bars_table.read().drop("arrival_id")


def ingest_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listed ticker's status from a dry run of the daily incremental load."""
    workspace = QueryWorkspace(spark, sf_dir)
    latest_dates = increments.latest_dates(workspace.tickers, workspace.bars)
    pending_bars = increments.due_bars(
        latest_dates,
        workspace.read("feed_bars"),
        workspace.read("history_bars"),
        RUN_TIME.date(),
    )
    return increments.increment_status(latest_dates, pending_bars)


def next_fetch_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listed ticker's next download date range and its lag in trading days."""
    workspace = QueryWorkspace(spark, sf_dir)
    return increments.fetch_ranges(
        increments.latest_dates(workspace.tickers, workspace.bars),
        workspace.calendar,
        RUN_TIME.date(),
    )


def listed_range_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the listed tickers' downloaded bars from 2023-07-05 (inclusive) to 2024-04-02 (exclusive)."""
    workspace = QueryWorkspace(spark, sf_dir)
    return get_downloads_between(
        workspace.read("history_bars"),
        workspace.tickers,
        date(2023, 7, 5),
        date(2024, 4, 2),
    )


def insert_ignore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert downloaded bars, skipping existing keys, and return the inserted rows."""
    workspace = QueryWorkspace(spark, sf_dir)
    bars_table = workspace.copy("stored_bars", layouts.BARS)
    return loading.insert_bars(
        workspace.read("history_bars"), bars_table, RUN_TIME
    ).drop("arrival_id")


def upsert_stamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed's new and revised bars with audit timestamps and return the bar table."""
    workspace = QueryWorkspace(spark, sf_dir)
    bars_table = workspace.copy("stored_bars", layouts.BARS)
    loading.upsert_bars(workspace.read("feed_bars"), bars_table, RUN_TIME)
    return bars_table.read().drop("arrival_id")


def late_bar_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bars inserted by an incremental load with a 30-day lookback, flagging late arrivals."""
    workspace = QueryWorkspace(spark, sf_dir)
    bars_table = workspace.copy("stored_bars", layouts.BARS)
    inserted_bars = loading.backfill_late_bars(
        workspace.tickers,
        workspace.read("feed_bars"),
        bars_table,
        workspace.path("changes"),
        RUN_TIME,
    )
    return inserted_bars.select(*schemas.OHLCV_BARS.names, "late")


def ticker_list_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load symbols and their positions from the valid JSON ticker lists."""
    workspace = QueryWorkspace(spark, sf_dir)
    return files.load_ticker_lists(
        workspace.read("ticker_files"),
        workspace.path("symbols"),
        workspace.path("invalid_files"),
    )


def csv_bar_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse per-ticker CSV files into typed bars, each with its source file ID."""
    workspace = QueryWorkspace(spark, sf_dir)
    return files.load_csv_bars(
        workspace.read("csv_exports"),
        workspace.path("bars"),
        workspace.path("bad_lines"),
    )


def per_ticker_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export bars to per-ticker CSV directories and return their names, row counts and date ranges."""
    workspace = QueryWorkspace(spark, sf_dir)
    return files.export_per_ticker(workspace.bars, workspace.path("export"))
