"""Jobs that write training datasets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators import adjustments, training_data
from barflow.operators.downloads import filter_by_tickers
from barflow.session import checkpoint
from barflow.sources.reports import publish


def assemble_training_frame(
    tickers: DataFrame, bars: DataFrame, features: DataFrame, target: str, report: str
) -> DataFrame:
    """Publish the listed tickers' bars joined with their features, and report the tickers that yield no rows."""
    training_frame = publish(
        training_data.join_features(filter_by_tickers(bars, tickers), features), target
    )
    tickers_with_bars = bars.select(
        "ticker", F.lit("no_features").alias("reason")
    ).distinct()
    missing_tickers = tickers.join(
        training_frame.select("ticker").distinct(), "ticker", "left_anti"
    )
    publish(
        missing_tickers.join(tickers_with_bars, "ticker", "left").fillna(
            "no_bars", "reason"
        ),
        report,
    )
    return training_frame


def adjust_for_splits(
    bars: DataFrame, target: str, report: str, quarantine: str
) -> DataFrame:
    """Publish bars split-adjusted to the latest share basis, usable as input to any job that takes bars.

    Reports detected splits and quarantines invalid bars. Returns each bar's ratio, factor and adjusted values.
    """
    adjusted = checkpoint(adjustments.split_adjusted(bars))
    publish(adjustments.to_bar_schema(adjusted), target)
    publish(
        adjusted.filter(F.col("split_ratio") != 1).select(
            "ticker", "date", "split_ratio"
        ),
        report,
    )
    publish(
        bars.withColumn("reason", adjustments.price_validation_error()).dropna(
            subset="reason"
        ),
        quarantine,
    )
    return adjusted


def load_adjusted_closes(bars: DataFrame, quotes: DataFrame, target: str) -> DataFrame:
    """Publish a copy of the bar table with `adj_close`, using adjustment factors backfilled from the feed.

    Other jobs read it at adjusted prices through `apply_price_adjustment` (`--adjusted` on the command line).
    """
    return publish(adjustments.with_adjusted_close(bars, quotes), target)


def write_close_windows(bars: DataFrame, target: str) -> DataFrame:
    """Publish sliding windows of 60 input closes and five target closes."""
    return publish(training_data.close_windows(bars), target)


def write_indicator_windows(
    bars: DataFrame, target: str, split_date: date
) -> DataFrame:
    """Publish sliding windows with indicator inputs to `<target>/train` and `<target>/validation`.

    A single partitioned write would have to sort the windows, which are 60 times the size of the source bars.
    """
    splits = training_data.build_indicator_windows(bars, split_date)
    train, validation = (
        publish(df, f"{target}/{split}") for split, df in splits.items()
    )
    return train.union(validation)
