"""Data quality checks that need a ticker's full history: gaps, price jumps and stale prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.trading_days import TradingCalendar
from barflow.operators.series import (
    DAILY,
    filter_finite_closes,
    filter_positive_closes,
    with_returns,
)
from barflow.schemas import BAR_KEY

# Skip nearly flat tickers whose median absolute deviation is below this, or every tick would be flagged as a jump.
_MIN_DEVIATION = 1e-9


def find_history_gaps(bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Find ranges of missing trading days between a ticker's consecutive bars with a finite close."""
    return (
        filter_finite_closes(bars)
        .select(*BAR_KEY, F.date_add(DAILY.previous("date"), 1).alias("expected"))
        .filter(F.col("expected") < F.col("date"))
        .select(
            "ticker", calendar.days_in(F.col("expected"), F.col("date")).alias("days")
        )
        .filter(F.size("days") > 0)
        .select(
            "ticker",
            F.array_min("days").alias("gap_start"),
            F.array_max("days").alias("gap_end"),
            F.size("days").cast("long").alias("n_days"),
        )
    )


def find_price_jumps(bars: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Find daily returns more than `threshold` median absolute deviations from the ticker's median return."""
    centred_return = F.col("daily_return") - F.col("_median")
    return (
        with_returns(filter_positive_closes(bars))
        .withColumn("_median", F.median("daily_return").over(DAILY.whole))
        .withColumn("_deviation", F.median(F.abs(centred_return)).over(DAILY.whole))
        .withColumn("score", F.try_divide(centred_return, "_deviation"))
        .filter((F.col("_deviation") >= _MIN_DEVIATION) & (F.abs("score") > threshold))
        .select(*BAR_KEY, "close", "prev_close", "daily_return", "score")
    )


def find_stale_price_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least `min_bars` consecutive identical closes. `n_idle` counts each run's zero-volume bars."""
    return (
        filter_finite_closes(bars)
        .withColumn("_moved", F.col("close") != DAILY.previous("close"))
        .withColumn("_run", F.count_if("_moved").over(DAILY.so_far))
        .groupBy("ticker", "_run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.min("close").alias("close"),
            F.count("*").alias("n_bars"),
            F.count_if(F.col("volume") == 0).alias("n_idle"),
        )
        .filter(F.col("n_bars") >= min_bars)
        .drop("_run")
    )
