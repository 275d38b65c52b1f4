"""Exploratory queries over the stored bars and downloads."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import correlations, summaries
from barflow.operators.similar_tickers import find_correlated_pairs
from barflow.queries.workspace import SPLIT_DATE, QueryWorkspace
from barflow.sources.ticker_lists import extract_list_entries


def eda_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count, date range, min, max, mean, standard deviation and median of each ticker's closes."""
    return summaries.summarize_closes(QueryWorkspace(spark, sf_dir).bars)


def return_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the distribution of daily returns per ticker and year."""
    return summaries.summarize_returns_by_year(QueryWorkspace(spark, sf_dir).bars)


def period_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample daily bars to weekly, monthly and yearly bars with their returns."""
    return summaries.resample_bars(QueryWorkspace(spark, sf_dir).bars)


def feature_target_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each feature's correlation with the next day's return, per ticker."""
    return correlations.feature_correlations(QueryWorkspace(spark, sf_dir).bars)


def list_return_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns among the tickers in each JSON list."""
    workspace = QueryWorkspace(spark, sf_dir)
    members = (
        extract_list_entries(workspace.read("ticker_files"))
        .select("file_id", "ticker")
        .distinct()
    )
    return correlations.list_correlations(members, workspace.bars)


def approx_correlated_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ticker pairs with a return correlation of at least 0.8 in the current period. May miss a few pairs."""
    return find_correlated_pairs(QueryWorkspace(spark, sf_dir).bars, SPLIT_DATE)


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate market-wide quantiles of close, volume and return per year."""
    return summaries.estimate_market_quantiles(QueryWorkspace(spark, sf_dir).bars)


def approx_download_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct ticker and bar counts across all downloads, per month and in total."""
    workspace = QueryWorkspace(spark, sf_dir)
    return summaries.estimate_download_coverage(
        workspace.read("history_bars").union(workspace.read("feed_bars"))
    )
