"""Data drift detection between a base period and the current period, which begins at `split_date`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.labels import unpivot_columns
from barflow.operators.series import (
    DAILY,
    clipped_returns,
    filter_finite_closes,
    with_returns,
)
from barflow.operators.summaries import unpivot_market_measures
from barflow.schemas import BAR_KEY

# Drift thresholds for the population stability index (PSI) and the current-to-base ratio of error or volatility.
PSI_LIMIT = 0.2
RATIO_LIMIT = 1.5

_BUCKETS = 10

# With 1,000 quantiles per distribution and a relative rank error of 1/5000, the KS distance is accurate to 0.0024.
_QUANTILES = 1_000
_QUANTILE_ACCURACY = 5_000


def with_error_ratio(df: DataFrame, current_col: str, base_col: str) -> DataFrame:
    """Add the current-to-base error `ratio` and a `drifted` flag, which is false if the ratio is undefined."""
    return df.withColumn("ratio", F.try_divide(current_col, base_col)).withColumn(
        "drifted", F.coalesce(F.col("ratio") > RATIO_LIMIT, F.lit(False))
    )


def population_stability(
    bars: DataFrame,
    split_date: date,
    features: Sequence[str] = ("close", "volume", "daily_return"),
) -> DataFrame:
    """Compute the PSI and the shifts in mean and standard deviation per ticker and feature.

    The PSI compares the periods' proportions in ten equal-width buckets over the base period's range. A pseudocount
    of 0.5 is added to every bucket so that none is empty.
    """
    is_base = F.col("date") < split_date

    def with_base_range(name: str) -> Column:
        value = F.col(name).cast("double")
        base_value = F.when(is_base, value)
        low = F.min(base_value).over(DAILY.whole)
        high = F.max(base_value).over(DAILY.whole)
        return F.struct(value.alias("value"), low.alias("low"), high.alias("high"))

    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    scaled_value = F.try_divide(_BUCKETS * (value - low), high - low)
    bucketed_df = (
        with_returns(filter_finite_closes(bars))
        .select(
            "ticker",
            is_base.alias("is_base"),
            *[with_base_range(name).alias(f"_{name}") for name in features],
        )
        .select(
            "ticker",
            "is_base",
            unpivot_columns(
                {name: F.col(f"_{name}") for name in features}, "feature", "ranged"
            ),
        )
        .select("ticker", "feature", "is_base", "ranged.*")
        .filter(value.isNotNull() & (high > low))
        .withColumn(
            "bucket",
            F.floor(F.greatest(F.least(scaled_value, F.lit(_BUCKETS - 1)), F.lit(0))),
        )
    )

    def build_period_aggs(period: str, in_period: Column) -> list[Column]:
        period_value = F.when(in_period, value)
        counts = F.array(
            *[
                F.count_if(in_period & (F.col("bucket") == bucket))
                for bucket in range(_BUCKETS)
            ]
        )
        return [
            F.count(period_value).alias(f"n_{period}"),
            counts.alias(f"{period}_counts"),
            F.avg(period_value).alias(f"{period}_mean"),
            F.stddev_samp(period_value).alias(f"{period}_std"),
        ]

    def get_proportions(period: str) -> Column:
        return F.transform(
            f"{period}_counts",
            lambda count: (count + 0.5) / (F.col(f"n_{period}") + _BUCKETS / 2),
        )

    psi_terms = F.zip_with(
        get_proportions("current"),
        get_proportions("base"),
        lambda p, q: (p - q) * F.ln(p / q),
    )
    return (
        bucketed_df.groupBy("ticker", "feature")
        .agg(
            *build_period_aggs("base", F.col("is_base")),
            *build_period_aggs("current", ~F.col("is_base")),
        )
        .filter(F.least("n_base", "n_current") >= 2)
        .select(
            "ticker",
            "feature",
            "n_base",
            "n_current",
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x).alias("psi"),
            (F.col("current_mean") - F.col("base_mean")).alias("mean_shift"),
            (F.col("current_std") - F.col("base_std")).alias("std_shift"),
        )
        .withColumn("drifted", F.col("psi") > PSI_LIMIT)
    )


def volatility_drift(bars: DataFrame, split_date: date) -> DataFrame:
    """Return (ticker, drifted), flagging return volatility that rose or fell by a factor above `RATIO_LIMIT`."""
    is_base = F.col("date") < split_date
    base_std = F.stddev_samp(F.when(is_base, F.col("daily_return")))
    current_std = F.stddev_samp(F.when(~is_base, F.col("daily_return")))
    drifted = (current_std > RATIO_LIMIT * base_std) | (
        base_std > RATIO_LIMIT * current_std
    )
    return (
        clipped_returns(bars)
        .groupBy("ticker")
        .agg(F.coalesce(drifted, F.lit(False)).alias("drifted"))
    )


def naive_forecast_drift(
    bars: DataFrame, split_date: date, window_size: int = 20
) -> DataFrame:
    """Compare a previous-close forecast's rolling RMSE with its base-period RMSE for each current-period bar."""
    error = F.col("close") - DAILY.previous("close")
    squared_error = F.col("_error") * F.col("_error")
    is_base = F.col("date") < split_date
    rmse_df = (
        filter_finite_closes(bars)
        .withColumns({"_error": error, "_row": DAILY.position()})
        .withColumns(
            {
                "rolling_rmse": F.sqrt(
                    F.avg(squared_error).over(DAILY.trailing(window_size))
                ),
                "base_rmse": F.sqrt(
                    F.avg(F.when(is_base, squared_error)).over(DAILY.whole)
                ),
            }
        )
        .filter(~is_base & (F.col("_row") > window_size))
        .select(*BAR_KEY, "rolling_rmse", "base_rmse")
    )
    return with_error_ratio(rmse_df, "rolling_rmse", "base_rmse")


def market_drift(bars: DataFrame, split_date: date) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance of each current month's returns and volumes from the base period's.

    All tickers are aggregated in one pass into a quantile sketch per period; only the quantiles are then compared.
    """
    probabilities = F.expr(
        f"array({', '.join(f'{step / _QUANTILES}D' for step in range(1, _QUANTILES + 1))})"
    )
    month = F.when(F.col("date") >= split_date, F.trunc("date", "month"))
    is_base = F.col("month_start").isNull()
    feature_window = Window.partitionBy("feature")
    monthly_df = (
        unpivot_market_measures(bars, "feature", ["volume", "daily_return"])
        .groupBy("feature", month.alias("month_start"))
        .agg(
            F.count("*").alias("n_month"),
            F.percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "own"
            ),
        )
        .withColumns(
            {
                "n_base": F.max(F.when(is_base, F.col("n_month"))).over(feature_window),
                "base": F.max(F.when(is_base, F.col("own"))).over(feature_window),
            }
        )
        .dropna(subset=["month_start", "n_base"])
    )
    keys = ["feature", "month_start"]
    sign = F.when(F.col("place") < _QUANTILES, 1).otherwise(-1)
    cdf_window = (
        Window.partitionBy(keys)
        .orderBy("value")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return (
        monthly_df.select(
            *keys,
            "n_base",
            "n_month",
            F.posexplode(F.concat("base", "own")).alias("place", "value"),
        )
        .withColumn("lead", F.sum(sign).over(cdf_window))
        .groupBy(*keys, "n_base", "n_month")
        .agg((F.max(F.abs("lead")) / _QUANTILES).alias("distance"))
    )
