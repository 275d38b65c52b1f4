"""Queries that replay archived tables through the streaming jobs. Each returns the final state of its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.queries.workspace import QueryWorkspace
from barflow.sources import layouts
from barflow.streaming import bars, monitors, trades


def stream_bar_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the completed bars ingested from the feed into the bar table, with their source `arrival_id`."""
    workspace = QueryWorkspace(spark, sf_dir)
    bars_table = workspace.copy("stored_bars", layouts.BARS)
    rejects_table = workspace.table("rejects", layouts.REJECTS)
    workspace.replay.run(
        bars.ingest_bars(
            workspace.stream("feed_bars", "arrival_id"), bars_table, rejects_table
        )
    )
    return (
        bars_table.read()
        .filter(F.col("arrival_id").isNotNull())
        .select(*schemas.OHLCV_BARS.names, "arrival_id")
    )


def stream_bar_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest version of each bar in the feed, with its first and last fetch timestamps."""
    workspace = QueryWorkspace(spark, sf_dir)
    live_bars_table = workspace.table("live_bars", bars.LIVE_BARS)
    workspace.replay.run(
        bars.keep_live_bars(
            workspace.stream("feed_bars", "arrival_id"), live_bars_table
        )
    )
    return live_bars_table.read()


def stream_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute features for the feed's completed bars, skipping out-of-order arrivals."""
    workspace = QueryWorkspace(spark, sf_dir)
    features_table = workspace.table("features", layouts.FEATURES)
    tails_table = workspace.table("tails", layouts.TAILS)
    workspace.replay.run(
        bars.keep_features(
            workspace.stream("feed_bars", "arrival_id"), features_table, tails_table
        )
    )
    return features_table.read()


def stream_last_60_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest 60 closes per downloaded ticker, and whether there are enough for a prediction."""
    workspace = QueryWorkspace(spark, sf_dir)
    closes_table = workspace.table("latest_closes", bars.LATEST_CLOSES)
    workspace.replay.run(
        bars.keep_latest_closes(
            workspace.stream("history_bars", "arrival_id"), closes_table
        )
    )
    return closes_table.read().select(bars.SERVED_CLOSES.names)


def stream_hourly_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate trades into hourly bars by event time, counting each late trade exactly once."""
    workspace = QueryWorkspace(spark, sf_dir)
    ticks_df = workspace.stream("trade_ticks", F.col("received_at").cast("timestamp"))
    seen_table = workspace.table("seen_trades", trades.SEEN_TRADES)
    hourly_table = workspace.table("hourly_bars", trades.HOURLY_BARS)
    workspace.replay.run(trades.keep_hourly_bars(ticks_df, seen_table, hourly_table))
    return hourly_table.read().select(schemas.HOURLY_BARS.names)


def stream_quality_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the feed's invalid, unfinished and late bars per fetch date."""
    workspace = QueryWorkspace(spark, sf_dir)
    feed_df = workspace.stream("feed_bars", "arrival_id")
    counts_table = workspace.table("daily_quality", monitors.DAILY_QUALITY)
    validation_table = workspace.table("verdicts", monitors.VERDICTS)
    rejects_table = workspace.table("rejects", layouts.REJECTS)
    workspace.replay.run(
        monitors.monitor_quality(feed_df, validation_table, rejects_table, counts_table)
    )
    return counts_table.read()


def stream_forecast_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the error of each served prediction whose actual close is available."""
    workspace = QueryWorkspace(spark, sf_dir)
    errors_table = workspace.table("forecast_errors", monitors.FORECAST_ERRORS)
    job = monitors.monitor_forecasts(
        workspace.stream("forecasts", F.col("made_at").cast("timestamp")),
        workspace.replay.stream(
            "closes",
            workspace.bars.select("ticker", "date", "close"),
            F.unix_date("date"),
        ),
        workspace.calendar,
        workspace.table("seen_closes", monitors.SEEN_CLOSES),
        workspace.table("open_predictions", monitors.OPEN_PREDICTIONS),
        errors_table,
    )
    workspace.replay.run(job)
    return errors_table.read()
