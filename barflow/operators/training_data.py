"""Model training data: bars joined with features, and sliding-window datasets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.labels import first_label
from barflow.operators.downloads import filter_by_tickers
from barflow.operators.features import with_bands, with_macd
from barflow.operators.series import DAILY, filter_finite_closes, collect_sorted_by_date
from barflow.operators.skew import repartition_for_windows
from barflow.schemas import BAR_KEY, BAR_VALUES

# Model input length and forecast horizon, in bars.
INPUT_DAYS = 60
HORIZON = 5

_WINDOWS_PER_BLOCK = 1_000


def join_features(bars: DataFrame, features: DataFrame) -> DataFrame:
    """Join each bar's open, high and low to its feature row, dropping unmatched bars."""
    return bars.select(*BAR_KEY, "open", "high", "low").join(features, BAR_KEY)


def compute_feature_coverage(
    tickers: DataFrame, bars: DataFrame, features: DataFrame
) -> DataFrame:
    """Count the bars that `join_features` matches and drops per listed ticker, and report the first unmatched date."""
    is_unmatched = F.col("joined").isNull()
    counts = (
        bars.select(BAR_KEY)
        .join(features.select(*BAR_KEY, F.lit(True).alias("joined")), BAR_KEY, "left")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_bars"),
            F.count("joined").alias("n_joined"),
            F.count_if(is_unmatched).alias("n_lost"),
            F.min(F.when(is_unmatched, F.col("date"))).alias("first_lost"),
        )
    )
    status = first_label(
        {
            "no_bars": F.col("n_bars") == 0,
            "no_features": F.col("n_joined") == 0,
            "partial": F.col("n_lost") > 0,
            "complete": F.lit(True),
        }
    )
    return (
        tickers.join(counts, "ticker", "left")
        .fillna(0)
        .select(
            "ticker",
            status.alias("status"),
            "n_bars",
            "n_joined",
            "n_lost",
            "first_lost",
        )
    )


def get_latest_bars(
    tickers: DataFrame, bars: DataFrame, count: int = INPUT_DAYS
) -> DataFrame:
    """Return the latest `count` bars per listed ticker (`recency` 1 is newest), without validating their values."""
    return filter_by_tickers(DAILY.latest(bars, count), tickers).select(
        *BAR_KEY, *BAR_VALUES, "recency"
    )


def build_inference_windows(bars: DataFrame) -> DataFrame:
    """Build inference inputs as (ticker, as_of, closes), with the last `INPUT_DAYS` closes, oldest first."""
    return (
        DAILY.latest(bars, INPUT_DAYS)
        .groupBy("ticker")
        .agg(
            F.max("date").alias("as_of"),
            collect_sorted_by_date("close")["close"].alias("closes"),
        )
        .filter(F.size("closes") == INPUT_DAYS)
    )


def windows(
    rows: DataFrame, targets_since: date | None = None, **inputs: str
) -> DataFrame:
    """Build one row per complete sliding window, with the `date` and `close` of its last input bar.

    Each keyword names an array of the last `INPUT_DAYS` values of a column. `targets` holds the next `HORIZON`
    closes, ending on `target_end`. All arrays are ordered oldest first. If `targets_since` is set, only windows
    whose targets start on or after that date are returned.

    Bars are collected into fixed-size overlapping blocks, and each window is a slice of its block. A sliding
    frame would collect every value again for each window that contains it.
    """
    columns = list(dict.fromkeys(["close", *inputs.values()]))
    overlap = INPUT_DAYS + HORIZON - 1
    row_idx = F.col("_row")
    start_pos = F.col("_first")
    end_pos = F.col("_first") + (INPUT_DAYS - 1)
    earliest_start = F.greatest(row_idx - overlap, F.lit(0))
    blocks = F.sequence(
        F.floor(earliest_start / _WINDOWS_PER_BLOCK),
        F.floor(row_idx / _WINDOWS_PER_BLOCK),
    )
    is_before_cutoff = (
        DAILY.following("date", INPUT_DAYS) < targets_since
        if targets_since
        else F.lit(False)
    )
    return (
        rows.withColumns({"_row": DAILY.position() - 1, "_too_old": is_before_cutoff})
        .filter("_too_old IS NOT TRUE")
        .withColumn("_block", F.explode(blocks))
        .groupBy("ticker", "_block")
        .agg(collect_sorted_by_date(*columns).alias("bars"))
        .filter(F.size("bars") > overlap)
        .select("ticker", *[f"bars.{name}" for name in ["date", *columns]])
        .withColumn("_first", F.explode(F.sequence(F.lit(1), F.size("date") - overlap)))
        .select(
            "ticker",
            F.element_at("date", end_pos).alias("date"),
            F.element_at("close", end_pos).alias("close"),
            *[
                F.slice(column, start_pos, INPUT_DAYS).alias(name)
                for name, column in inputs.items()
            ],
            F.slice("close", end_pos + 1, HORIZON).alias("targets"),
            F.element_at("date", end_pos + HORIZON).alias("target_end"),
        )
    )


def close_windows(bars: DataFrame) -> DataFrame:
    """Build windows with past closes as inputs and subsequent closes as targets."""
    return windows(filter_finite_closes(bars), inputs="close").select(
        *BAR_KEY, "target_end", "inputs", "targets"
    )


def build_indicator_windows(bars: DataFrame, split_date: date) -> dict[str, DataFrame]:
    """Build 'train' and 'validation' windows of closes and indicators, split by target date.

    Windows whose targets straddle `split_date` are dropped to prevent target leakage between the splits.
    """
    inputs = {"closes": "close", "ema_10": "EMA_10", "macd": "MACD", "sma_20": "SMA_20"}
    row_count = bars.count()

    def with_indicators(history: DataFrame) -> DataFrame:
        return with_macd(
            with_bands(
                filter_finite_closes(repartition_for_windows(history, DAILY, row_count))
            )
        )

    splits = {
        "train": windows(
            with_indicators(bars.filter(F.col("date") < split_date)), **inputs
        ),
        "validation": windows(
            with_indicators(bars), targets_since=split_date, **inputs
        ),
    }
    return {
        split: rows.select(*BAR_KEY, F.lit(split).alias("split"), *inputs, "targets")
        for split, rows in splits.items()
    }
