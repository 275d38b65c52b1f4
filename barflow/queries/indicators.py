"""Queries for additional technical indicators on daily bars and tick data."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import indicators, trades
from barflow.operators.features import compute_features
from barflow.operators.series import DAILY, HOURLY, filter_finite_closes
from barflow.operators.skew import repartition_for_windows
from barflow.plans.features import publish_indicators
from barflow.plans.files import load_trades
from barflow.queries.workspace import QueryWorkspace
from barflow.schemas import BAR_KEY


def _load_finite_closes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_finite_closes(
        repartition_for_windows(QueryWorkspace(spark, sf_dir).bars, DAILY)
    ).select(*BAR_KEY, "close")


def indicator_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a wide table of all daily indicators: features, SMAs, daily return, volatility and RSI."""
    workspace = QueryWorkspace(spark, sf_dir)
    return publish_indicators(workspace.bars, workspace.path("indicators"))


def ema_any_span(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exponential moving averages of close, high and volume, with spans from 2 to 200."""
    spans_by_column = {"close": [2, 50, 200], "high": [10], "volume": [10]}
    return indicators.exponential_averages(
        QueryWorkspace(spark, sf_dir).bars, spans_by_column
    )


def moving_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute simple moving averages of the close over 5, 10, 50 and 200 bars."""
    return indicators.with_simple_averages(_load_finite_closes(spark, sf_dir))


def rsi_14(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the simple and smoothed 14-bar relative strength index (RSI)."""
    return indicators.with_relative_strength(_load_finite_closes(spark, sf_dir)).drop(
        "close"
    )


def daily_return(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily returns and 20-bar rolling volatility."""
    return indicators.with_volatility(_load_finite_closes(spark, sf_dir)).drop("close")


def indicator_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect MACD zero-line crossovers and Bollinger band breakouts in daily bars."""
    return indicators.crossing_signals(QueryWorkspace(spark, sf_dir).bars)


def approx_latest_ema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each ticker's latest EMAs and MACD using only its recent bars."""
    return indicators.latest_emas(QueryWorkspace(spark, sf_dir).bars)


def ticks_to_daily_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate valid trades into daily bars."""
    workspace = QueryWorkspace(spark, sf_dir)
    return load_trades(
        workspace.read("trade_ticks"),
        workspace.path("bars"),
        workspace.path("quarantine"),
    )


def hourly_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate trades into hourly bars and compute the feature table's columns on them."""
    ticks = QueryWorkspace(spark, sf_dir).read("trade_ticks")
    return compute_features(
        trades.hourly_bars(trades.get_valid_trades(ticks)), HOURLY, ticks.count()
    )


def tick_ema_macd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute tick-level EMAs and MACD."""
    return trades.trade_macd(QueryWorkspace(spark, sf_dir).read("trade_ticks"))


def tick_bollinger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute tick-level Bollinger bands and volume change."""
    return trades.trade_bands(QueryWorkspace(spark, sf_dir).read("trade_ticks"))
