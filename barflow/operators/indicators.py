"""Technical indicators beyond the feature table. Window sizes are measured in bars, not days."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.labels import first_label
from barflow.functions.numbers import finite_or_null
from barflow.operators.ema import decay_factor, decayed_sums, with_emas
from barflow.operators.features import (
    EMA_SPANS,
    macd,
    with_bands,
    with_features,
    with_macd,
)
from barflow.operators.series import DAILY, filter_finite_closes, with_returns
from barflow.operators.skew import repartition_for_windows
from barflow.schemas import BAR_KEY, FEATURE_INPUT, FEATURES

# Standard window sizes for simple moving averages (SMAs).
SMA_LENGTHS = (5, 10, 50, 200)

_BLOCK = 10


def all_indicators(bars: DataFrame) -> DataFrame:
    """Compute the feature table's columns, SMAs, RSI, daily return and volatility with a single shuffle."""
    df = filter_finite_closes(repartition_for_windows(bars, DAILY)).select(
        FEATURE_INPUT.names
    )
    df = with_relative_strength(
        with_features(with_volatility(with_simple_averages(df)))
    )
    return df.select(
        *FEATURES.names, *[name for name in df.columns if name not in FEATURES.names]
    )


def with_simple_averages(
    df: DataFrame, window_sizes: Sequence[int] = SMA_LENGTHS
) -> DataFrame:
    """Add `SMA_<n>` for each window size: the mean of the current and up to n - 1 preceding finite closes.

    Spark recomputes a sliding frame for every row, so long frames are built from partial sums of `_BLOCK` bars.
    Unlike a difference of running totals, this leaves no rounding error from an outlier once it exits the frame.
    """

    def rolling_sum(window_size: int) -> Column:
        n_blocks, remainder = divmod(window_size, _BLOCK)
        sizes = [_BLOCK] * n_blocks + [remainder] * (remainder > 0)
        return sum(
            DAILY.previous(f"_sum_{size}", _BLOCK * i, 0.0)
            for i, size in enumerate(sizes)
        )

    sizes = {_BLOCK} | {n % _BLOCK for n in window_sizes} - {0}
    temp_cols = {"_row": DAILY.position()} | {
        f"_sum_{size}": F.sum("close").over(DAILY.trailing(size)) for size in sizes
    }
    smas = {
        f"SMA_{n}": rolling_sum(n) / F.least("_row", F.lit(n)) for n in window_sizes
    }
    return df.withColumns(temp_cols).withColumns(smas).drop(*temp_cols)


def exponential_averages(
    bars: DataFrame, spans: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Compute `ema_<column>_<span>` on every bar for each column and span, skipping non-finite values per column."""
    bars = repartition_for_windows(bars, DAILY)
    df = bars.withColumns(
        {column: finite_or_null(F.col(column).cast("double")) for column in spans}
    )
    ema_cols = []
    for column, column_spans in spans.items():
        named_spans = {f"ema_{column}_{span}": span for span in column_spans}
        df = with_emas(df, DAILY, column, named_spans)
        ema_cols += named_spans
    return df.select(*BAR_KEY, *ema_cols)


def latest_emas(bars: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Approximate each ticker's latest EMAs and MACD to within `tolerance` times its maximum absolute close.

    Only the bars needed for that tolerance are shuffled; the oldest one seeds the EMA in place of earlier history.
    """
    lookback = 1 + math.ceil(
        math.log(tolerance / 2, decay_factor(max(EMA_SPANS.values())))
    )
    age = F.col("recency") - 1
    emas = []
    for name, span in EMA_SPANS.items():
        decay = decay_factor(span)
        weighted_sum = (1 - decay) * F.sum(F.col("close") * F.pow(decay, age))
        emas.append(
            (
                weighted_sum + F.min_by("close", "date") * F.pow(decay, F.count("*"))
            ).alias(name)
        )
    return (
        DAILY.latest(filter_finite_closes(bars), lookback)
        .groupBy("ticker")
        .agg(
            F.max("date").alias("date"), F.max_by("close", "date").alias("close"), *emas
        )
        .withColumn("MACD", macd())
    )


def with_relative_strength(df: DataFrame, window_size: int = 14) -> DataFrame:
    """Add the relative strength index (RSI) of finite closes, using both rolling sums and Wilder's smoothing.

    Both are null until `window_size` price changes are available, and when there are no gains or losses.
    """

    def compute_rsi(gains: Column, losses: Column) -> Column:
        return F.when(
            F.col("_row") > window_size, 100 * F.try_divide(gains, gains + losses)
        )

    gain = F.col("_gain")
    loss = F.col("_loss")
    change = F.col("_change")
    window = DAILY.trailing(window_size)
    df = (
        df.withColumns(
            {
                "_row": DAILY.position(),
                "_change": F.col("close") - DAILY.previous("close"),
            }
        )
        .withColumns(
            {
                "_gain": F.greatest(change, F.lit(0.0)),
                "_loss": F.greatest(-change, F.lit(0.0)),
            }
        )
        .withColumn(
            f"RSI_{window_size}",
            compute_rsi(F.sum(gain).over(window), F.sum(loss).over(window)),
        )
        # Wilder's smoothing is seeded with a simple mean, so the initial changes get the same position and weight.
        .withColumn("_position", F.greatest("_row", F.lit(window_size + 1)))
    )
    decay = 1 - 1 / window_size
    return (
        decayed_sums(df, DAILY, "_position", {"_gain": decay, "_loss": decay})
        .withColumn(f"RSI_{window_size}_smoothed", compute_rsi(gain, loss))
        .drop("_row", "_change", "_gain", "_loss", "_position")
    )


def with_volatility(df: DataFrame, window_size: int = 20) -> DataFrame:
    """Add the simple return of finite closes and its sample standard deviation over the last `window_size` bars."""
    volatility = F.stddev_samp("daily_return").over(DAILY.trailing(window_size))
    return (
        with_returns(df)
        .withColumn(f"volatility_{window_size}", volatility)
        .drop("prev_close")
    )


def crossing_signals(bars: DataFrame, margin: float = 1e-6) -> DataFrame:
    """Detect MACD zero crossings and Bollinger band breakouts. `margin` suppresses signals from rounding error."""
    close, macd_line = F.col("close"), F.col("MACD")
    states = {
        "_trend": first_label(
            {"macd_up": macd_line > margin, "macd_down": macd_line < -margin}
        ),
        "_band": first_label(
            {
                "above_band": close > F.col("Upper_Band") + margin,
                "below_band": close < F.col("Lower_Band") - margin,
            }
        ),
    }
    transitions = [
        F.when(~F.col(name).eqNullSafe(DAILY.previous(name)), F.col(name))
        for name in states
    ]
    return (
        with_macd(
            with_bands(filter_finite_closes(repartition_for_windows(bars, DAILY)))
        )
        .withColumns(states)
        .withColumn("_entered", F.array(*transitions))
        .select(*BAR_KEY, F.explode("_entered").alias("signal"), "close")
        .dropna(subset="signal")
    )
