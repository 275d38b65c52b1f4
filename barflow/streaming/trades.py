"""Aggregate the trade stream into hourly bars."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from barflow import schemas
from barflow.operators import trades
from barflow.sources.layouts import TICKER_BUCKETS
from barflow.sources.partitioning import TableLayout
from barflow.sources.tables import Table
from barflow.streaming.running import for_each_batch

_TRADE_ORDER_SCHEMA = schemas.struct(ts=schemas.TIMESTAMP_NTZ, tick_id=schemas.LONG)

SEEN_TRADES = TableLayout(
    schemas.TRADES, ["tick_id"], time="ts", grain="day", partitioned=True
)
HOURLY_BARS = TableLayout(
    schemas.struct(
        schemas.HOURLY_BARS,
        first_trade=_TRADE_ORDER_SCHEMA,
        last_trade=_TRADE_ORDER_SCHEMA,
    ),
    ["ticker", "hour_start"],
    time="hour_start",
    grain="day",
    partitioned=True,
    buckets=TICKER_BUCKETS,
)


def keep_hourly_bars(
    ticks: DataFrame, seen_trades: Table, hourly_bars: Table
) -> DataStreamWriter:
    """Deduplicate trades and merge them into hourly bars by event time, regardless of how late they arrive."""

    def process_batch(batch_df: DataFrame) -> None:
        seen_trades.insert_missing(trades.get_valid_trades(batch_df))
        hourly_bars.catch_up(seen_trades, trades.hourly_bars, trades.merge_hourly_bars)

    return for_each_batch(ticks, process_batch)
