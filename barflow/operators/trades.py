"""Trade validation, OHLCV bar aggregation and per-trade indicators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow import schemas
from barflow.functions.labels import first_label
from barflow.functions.numbers import is_positive
from barflow.functions.times import hour_start
from barflow.operators.ema import with_segmented_emas
from barflow.operators.features import (
    EMA_SPANS,
    LOOKBACK,
    macd,
    with_bands,
    with_volume_change,
)
from barflow.operators.segments import split_series, with_lookback
from barflow.operators.series import Series

TRADE_SERIES = Series(("ticker",), ("ts", "tick_id"))


def _build_validation_rules() -> dict[str, Column]:
    """Return the conditions a valid trade must satisfy, keyed by rejection reason."""
    return {
        "missing_key": F.col("ticker").isNotNull() & F.col("ts").isNotNull(),
        "bad_price": is_positive("price"),
        "bad_shares": F.col("shares").isNotNull() & (F.col("shares") > 0),
    }


def _filter_valid(ticks: DataFrame) -> DataFrame:
    for rule in _build_validation_rules().values():
        ticks = ticks.filter(rule)
    return ticks.select(schemas.TRADES.names)


def get_valid_trades(ticks: DataFrame) -> DataFrame:
    """Return deduplicated trades that have a ticker, a timestamp, a positive price and positive shares."""
    return _filter_valid(ticks).distinct()


def get_invalid_trades(ticks: DataFrame) -> DataFrame:
    """Return deduplicated trades that fail validation, with the first failed rule in `reason`."""
    reason = first_label(
        {name: ~rule for name, rule in _build_validation_rules().items()}
    )
    return ticks.withColumn("reason", reason).dropna(subset="reason").distinct()


def _aggregate_bars(trades: DataFrame, interval: Column) -> DataFrame:
    sort_key = F.struct(*TRADE_SERIES.order)
    return trades.groupBy("ticker", interval).agg(
        F.min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", sort_key).alias("close"),
        F.sum("shares").alias("volume"),
        F.count("*").alias("n_ticks"),
        F.min(sort_key).alias("first_trade"),
        F.max(sort_key).alias("last_trade"),
    )


def aggregate_daily_bars(trades: DataFrame) -> DataFrame:
    """Aggregate validated `trades` into one bar per ticker and calendar day."""
    return _aggregate_bars(trades, F.to_date("ts").alias("date")).drop(
        "first_trade", "last_trade"
    )


def hourly_bars(trades: DataFrame) -> DataFrame:
    """Aggregate validated `trades` into one bar per ticker and clock hour, with its first and last trade's time and id."""
    return _aggregate_bars(trades, hour_start("ts").alias("hour_start"))


def merge_hourly_bars(some: DataFrame, others: DataFrame) -> DataFrame:
    """Merge two `hourly_bars` results computed from disjoint sets of trades."""
    return (
        some.unionByName(others)
        .groupBy("ticker", "hour_start")
        .agg(
            F.min_by("open", "first_trade").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "last_trade").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("n_ticks").alias("n_ticks"),
            F.min("first_trade").alias("first_trade"),
            F.max("last_trade").alias("last_trade"),
        )
    )


def trade_macd(ticks: DataFrame, segment_rows: int | None = None) -> DataFrame:
    """Compute price EMAs and MACD for every valid trade."""
    segments = split_series(
        _filter_valid(ticks), TRADE_SERIES, ticks.count(), segment_rows
    )
    return with_segmented_emas(segments, "price", EMA_SPANS).select(
        "tick_id", "ticker", "ts", "price", *EMA_SPANS, macd().alias("MACD")
    )


def _with_bands_and_volume_change(trades: DataFrame, series: Series) -> DataFrame:
    return with_volume_change(
        with_bands(trades, series, price="price"), series, volume="shares"
    )


def trade_bands(ticks: DataFrame, segment_rows: int | None = None) -> DataFrame:
    """Compute Bollinger bands and volume change for every valid trade."""
    segments = split_series(
        _filter_valid(ticks), TRADE_SERIES, ticks.count(), segment_rows
    )
    return with_lookback(segments, LOOKBACK, _with_bands_and_volume_change).rows.select(
        "tick_id",
        "ticker",
        "ts",
        "SMA_20",
        "STD_20",
        "Upper_Band",
        "Lower_Band",
        "Prev_Volume",
        "Volume_Change_Perc",
    )
