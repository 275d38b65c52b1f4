"""Exploratory summary statistics, per ticker and market-wide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.labels import unpivot_columns
from barflow.functions.numbers import finite_or_null, is_finite, relative_change
from barflow.functions.symbols import table_names
from barflow.operators.downloads import filter_keyed_downloads
from barflow.operators.series import Series, filter_positive_closes, with_returns
from barflow.schemas import BAR_KEY, PRICES

# Below this variance, the skewness and kurtosis of returns are dominated by rounding error.
_MIN_VARIANCE = 1e-18

# Quantile sketches have a relative rank error of at most 1/2000.
_QUANTILE_ACCURACY = 2_000

# HyperLogLog sketches have 2^14 registers, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def summarize_closes(bars: DataFrame) -> DataFrame:
    """Return each ticker's row count and the date range, min, max, mean, stddev and exact median of its finite closes."""
    close = F.col("close")
    close_date = F.when(close.isNotNull(), F.col("date"))
    return (
        bars.withColumn("close", finite_or_null(close))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(close).alias("n_closes"),
            F.min(close_date).alias("first_date"),
            F.max(close_date).alias("last_date"),
            F.min(close).alias("min_close"),
            F.max(close).alias("max_close"),
            F.avg(close).alias("mean_close"),
            F.stddev_samp(close).alias("std_close"),
            F.median(close).alias("median_close"),
        )
    )


def summarize_returns_by_year(bars: DataFrame) -> DataFrame:
    """Compute daily return distribution statistics and the share of up days per ticker and calendar year."""
    daily_return = F.col("daily_return")
    has_variance = F.var_pop(daily_return) >= _MIN_VARIANCE
    return (
        with_returns(filter_positive_closes(bars))
        .filter(daily_return.isNotNull())
        .groupBy("ticker", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("n_returns"),
            F.avg(daily_return).alias("mean_return"),
            F.stddev_samp(daily_return).alias("std_return"),
            F.min(daily_return).alias("min_return"),
            F.max(daily_return).alias("max_return"),
            F.avg((daily_return > 0).cast("double")).alias("up_share"),
            F.when(has_variance, F.skewness(daily_return)).alias("skewness"),
            F.when(has_variance, F.kurtosis(daily_return)).alias("excess_kurtosis"),
        )
    )


def resample_bars(
    bars: DataFrame, periods: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Resample daily bars with finite OHLC prices to each of `periods`, adding the period-over-period return."""
    for price in PRICES:
        bars = bars.filter(is_finite(price))
    period_starts = unpivot_columns(
        {period: F.trunc("date", period) for period in periods},
        "period",
        "period_start",
    )
    period_series = Series(("ticker", "period"), ("period_start",))
    return (
        # Repartition before the unpivot multiplies the rows, so the aggregation and the window share one shuffle.
        bars.repartition("ticker")
        .select("*", period_starts)
        .groupBy("ticker", "period", "period_start")
        .agg(
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("n_bars"),
        )
        .withColumn(
            "period_return", relative_change("close", period_series.previous("close"))
        )
    )


def build_export_manifest(bars: DataFrame) -> DataFrame:
    """Return each ticker's conventional table names, bar count and date range."""
    return bars.groupBy(
        *[name.alias(label) for label, name in table_names("ticker").items()]
    ).agg(
        F.count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def unpivot_market_measures(
    bars: DataFrame, label_col: str, measures: Sequence[str]
) -> DataFrame:
    """Unpivot the non-null closes, volumes or daily returns of bars with a positive close to (date, label_col, value)."""
    values = unpivot_columns(
        {name: F.col(name).cast("double") for name in measures}, label_col
    )
    return (
        with_returns(filter_positive_closes(bars))
        .select("date", values)
        .filter(F.col("value").isNotNull())
    )


def estimate_market_quantiles(
    bars: DataFrame, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate quantiles of close, volume and daily return per year, using sketches merged across tasks."""
    estimates = F.percentile_approx(
        "value", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        unpivot_market_measures(bars, "measure", ["close", "volume", "daily_return"])
        .groupBy(F.year("date").alias("year"), "measure")
        .agg(
            F.count("*").alias("n_values"),
            F.map_from_arrays(F.lit(list(percents)), estimates).alias("estimates"),
        )
        .select("*", F.explode("estimates").alias("percent", "estimate"))
        .select("year", "measure", "percent", "n_values", "estimate")
    )


def estimate_download_coverage(downloads: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers and bars per month. The 'all' total merges the monthly sketches."""
    return (
        filter_keyed_downloads(downloads)
        .groupBy(F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("ticker", _HLL_LG_CONFIG_K).alias("tickers"),
            F.hll_sketch_agg(F.xxhash64(*BAR_KEY), _HLL_LG_CONFIG_K).alias("bars"),
        )
        .withColumn(
            "month",
            F.explode(F.array(F.date_format("month_start", "yyyy-MM"), F.lit("all"))),
        )
        .groupBy("month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("n_tickers"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("n_bars"),
        )
    )
