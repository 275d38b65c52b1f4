"""Compute the feature table for all tickers: EMAs, MACD, Bollinger bands and volume change."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow import schemas
from barflow.functions.times import timestamp_ntz_literal
from barflow.operators.ema import resume_emas, with_emas
from barflow.operators.series import DAILY, Series, filter_finite_closes
from barflow.operators.skew import repartition_for_windows
from barflow.schemas import BAR_KEY

# Standard parameters: EMA spans, Bollinger window size in bars, and band width in standard deviations.
EMA_SPANS = {"EMA_10": 10, "EMA_12": 12, "EMA_26": 26}
BAND_LENGTH = 20
BAND_WIDTH = 2

# Number of stored rows per ticker needed to compute features incrementally.
LOOKBACK = BAND_LENGTH - 1


def macd() -> Column:
    return F.col("EMA_12") - F.col("EMA_26")


def with_macd(df: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add the three EMAs of the close, and MACD."""
    return with_emas(df, series, "close", EMA_SPANS).withColumn("MACD", macd())


def with_bands(
    df: DataFrame, series: Series = DAILY, price: str = "close"
) -> DataFrame:
    """Add Bollinger bands. Early rows use a partial window; the first has a mean but a null standard deviation."""
    window = series.trailing(BAND_LENGTH)
    middle_band = F.col("SMA_20")
    band_offset = BAND_WIDTH * F.col("STD_20")
    return df.withColumns(
        {
            "SMA_20": F.avg(price).over(window),
            "STD_20": F.stddev_samp(price).over(window),
        }
    ).withColumns(
        {
            "Upper_Band": middle_band + band_offset,
            "Lower_Band": middle_band - band_offset,
        }
    )


def with_volume_change(
    df: DataFrame, series: Series = DAILY, volume: str = "volume"
) -> DataFrame:
    """Add the previous volume and the percent change from it, which is null if the previous volume is 0."""
    pct_change = F.try_divide(
        100 * (F.col(volume).cast("double") - F.col("Prev_Volume")), "Prev_Volume"
    )
    return df.withColumn("Prev_Volume", series.previous(volume)).withColumn(
        "Volume_Change_Perc", pct_change
    )


def with_features(df: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add all feature columns to rows with a finite close. The windows share one shuffle."""
    return with_macd(with_volume_change(with_bands(df, series), series), series)


def compute_features(
    bars: DataFrame, series: Series = DAILY, row_count: int | None = None
) -> DataFrame:
    """Compute one feature row per bar with a finite close. Pass an upper estimate as `row_count` to skip a count."""
    bars = repartition_for_windows(bars, series, row_count)
    input_cols = [*series.keys, *series.order, "close", "volume"]
    return with_features(filter_finite_closes(bars).select(input_cols), series).select(
        *input_cols, *schemas.INDICATORS.names
    )


def missing_features(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute feature rows for the `bars` whose ticker and date are not in `stored`.

    The stored keys are unioned into the shuffle that the windows already require, so the wide feature rows are never
    shuffled for an anti-join, and up-to-date tickers are filtered out before any feature is computed.
    """
    keys = stored.select(*BAR_KEY, F.lit(True).alias("_stored"))
    df = (
        filter_finite_closes(bars)
        .select(schemas.FEATURE_INPUT.names)
        .unionByName(keys, allowMissingColumns=True)
    )
    flagged_df = (
        repartition_for_windows(df, DAILY, bars.count())
        .withColumn(
            "_missing", F.max("_stored").over(DAILY.ordered.rangeBetween(0, 0)).isNull()
        )
        .filter(F.col("_stored").isNull())
    )
    incomplete_df = flagged_df.withColumn(
        "_behind", F.max("_missing").over(DAILY.whole)
    ).filter("_behind")
    return (
        with_features(incomplete_df).filter("_missing").select(schemas.FEATURES.names)
    )


def continued_features(bars: DataFrame, tails: DataFrame) -> DataFrame:
    """Incrementally compute features for bars dated after `tails`, each ticker's last `LOOKBACK` feature rows.

    The result matches a full recompute: the stored closes fill the Bollinger window, and the EMAs resume from
    their stored values. Tickers absent from `tails` are computed from scratch.
    """
    stored_df = tails.select(
        *schemas.FEATURE_INPUT.names, F.struct(*EMA_SPANS).alias("_stored")
    )
    is_stored = F.col("_stored").isNotNull()
    df = (
        filter_finite_closes(bars)
        .select(schemas.FEATURE_INPUT.names)
        .unionByName(stored_df, allowMissingColumns=True)
        .withColumn(
            "_latest", F.max(F.when(is_stored, F.col("date"))).over(DAILY.whole)
        )
        .filter(
            is_stored | F.col("_latest").isNull() | (F.col("date") > F.col("_latest"))
        )
    )
    corrections = {
        f"_gap_{name}": F.last(
            F.col("_stored")[name] - F.col(name), ignorenulls=True
        ).over(DAILY.so_far)
        for name in EMA_SPANS
    }
    df = with_features(df).withColumns(
        {"_steps": F.count_if(~is_stored).over(DAILY.so_far), **corrections}
    )
    resumed_df = resume_emas(df.filter(~is_stored), EMA_SPANS, "_steps")
    return resumed_df.withColumn("MACD", macd()).select(schemas.FEATURES.names)


def created_before(cutoff: datetime) -> Column:
    """Check whether the bar was created before `cutoff`. A bar with a null `created_at` counts as new."""
    return F.col("created_at").isNotNull() & (
        F.col("created_at") < timestamp_ntz_literal(cutoff)
    )


def changed_since(bars: DataFrame, last_run: datetime) -> DataFrame:
    """Return the bars inserted or updated since `last_run`."""
    return bars.filter(
        ~created_before(last_run)
        | (F.col("last_modified_at") >= timestamp_ntz_literal(last_run))
    )


def stale_features(
    bars: DataFrame, last_run: datetime, tolerance: float = 1e-6
) -> DataFrame:
    """Find feature rows stored at `last_run` whose moving averages were invalidated by late-arriving bars."""
    bars = repartition_for_windows(bars, DAILY)
    was_stored = F.col("_was_stored")
    df = filter_finite_closes(bars).select(
        *BAR_KEY, "close", created_before(last_run).alias("_was_stored")
    )
    first_new_date = F.min(F.when(~was_stored, F.col("date"))).over(DAILY.whole)
    last_stored_date = F.max(F.when(was_stored, F.col("date"))).over(DAILY.whole)
    df = df.withColumn("_affected", first_new_date < last_stored_date).filter(
        "_affected"
    )

    for prefix, series in {
        "fresh": DAILY,
        "stored": DAILY.split_by("_was_stored"),
    }.items():
        df = df.withColumn(
            f"{prefix}_sma_20", F.avg("close").over(series.trailing(BAND_LENGTH))
        )
        df = with_emas(df, series, "close", {f"{prefix}_ema_26": EMA_SPANS["EMA_26"]})

    def is_stale(indicator: str) -> Column:
        recomputed = F.col(f"fresh_{indicator}")
        return F.abs(F.col(f"stored_{indicator}") - recomputed) > tolerance * F.abs(
            recomputed
        )

    return df.filter(was_stored & (is_stale("ema_26") | is_stale("sma_20"))).select(
        *BAR_KEY, "stored_ema_26", "fresh_ema_26", "stored_sma_20", "fresh_sma_20"
    )
