"""Queries that build training and inference datasets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barflow import schemas
from barflow.operators import training_data
from barflow.operators.features import created_before
from barflow.operators.series import filter_finite_closes
from barflow.plans import datasets
from barflow.plans.datasets import adjust_for_splits, load_adjusted_closes
from barflow.plans.features import append_features
from barflow.queries.workspace import SPLIT_DATE, QueryWorkspace
from barflow.sources import layouts


def training_frame(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the listed tickers' open, high and low prices joined with their features."""
    workspace = QueryWorkspace(spark, sf_dir)
    features = append_features(
        workspace.bars, workspace.table("features", layouts.FEATURES), workspace.tickers
    )
    return datasets.assemble_training_frame(
        workspace.tickers,
        workspace.bars,
        features,
        workspace.path("frame"),
        workspace.path("absent"),
    )


def missing_tickers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each listed ticker's bars missing from the training frame, given features last updated on 2024-06-16."""
    workspace = QueryWorkspace(spark, sf_dir)
    bars_with_features = filter_finite_closes(workspace.bars).filter(
        created_before(datetime(2024, 6, 16))
    )
    return training_data.compute_feature_coverage(
        workspace.tickers, workspace.bars, bars_with_features
    )


def last_60_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest 60 bars for each listed ticker."""
    workspace = QueryWorkspace(spark, sf_dir)
    return training_data.get_latest_bars(workspace.tickers, workspace.bars)


def sequences_60_5(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sliding windows of 60 closes, each with the next five closes as targets."""
    workspace = QueryWorkspace(spark, sf_dir)
    return datasets.write_close_windows(workspace.bars, workspace.path("windows"))


def feature_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sliding windows of closes and indicators, split chronologically into training and validation sets."""
    workspace = QueryWorkspace(spark, sf_dir)
    return datasets.write_indicator_windows(
        workspace.bars, workspace.path("windows"), SPLIT_DATE
    )


def split_adjusted_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored bars adjusted to each ticker's latest share basis, with split ratios inferred from prices."""
    workspace = QueryWorkspace(spark, sf_dir)
    return adjust_for_splits(
        workspace.bars,
        workspace.path("bars"),
        workspace.path("splits"),
        workspace.path("left_out"),
    )


def adj_close_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stored bar's adjusted close, with the factor and date of the feed quote it is derived from."""
    workspace = QueryWorkspace(spark, sf_dir)
    adjusted = load_adjusted_closes(
        workspace.bars,
        workspace.read("feed_bars", schemas.ADJUSTED_DOWNLOADS),
        workspace.path("bars"),
    )
    return adjusted.select(
        "ticker", "date", "close", "adj_close", "factor", "factor_date"
    )
