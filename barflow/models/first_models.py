"""Initial models for a ticker: one per family, trained before a split date and evaluated on the remaining closes."""

from collections.abc import Iterator
from datetime import date, datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow import schemas
from barflow.functions.numbers import root_mean_square
from barflow.models.backtest import compute_backtest_errors
from barflow.models.layers import FAMILIES
from barflow.models.least_squares import fit_per_ticker
from barflow.models.networks import DEFAULT_PARAMS, WINDOW_CLOSES, fit_network
from barflow.models.registry import MODEL_KEY, build_model_versions, version_id
from barflow.models.serving import LINEAR
from barflow.models.window_linear import fit_window_models, servable
from barflow.operators.series import DAILY, filter_positive_closes
from barflow.operators.skew import spread
from barflow.operators.training_data import HORIZON, INPUT_DAYS

_JOB = "setup"
_CLOSES_PER_TASK = 20_000


def window_counts(bars: DataFrame, split_date: date) -> DataFrame:
    """Count bars, training windows and validation windows per ticker, and find its last training date (`last_seen`).

    A training window has all of its targets before `split_date`; a validation window has none before it.
    """
    is_train = F.col("date") < split_date
    n_bars = F.count("*")
    n_train_bars = F.count_if(is_train)
    return (
        filter_positive_closes(bars)
        .groupBy("ticker")
        .agg(
            n_bars.alias("n_bars"),
            F.greatest(n_train_bars - (WINDOW_CLOSES - 1), F.lit(0)).alias("n_train"),
            F.greatest(
                n_bars - F.greatest(n_train_bars, F.lit(INPUT_DAYS)) - (HORIZON - 1),
                F.lit(0),
            ).alias("n_valid"),
            F.max(F.when(is_train, F.col("date"))).alias("last_seen"),
        )
    )


def train_initial_linear_models(
    bars: DataFrame, split_date: date, run_time: datetime
) -> DataFrame:
    """Train linear models and return their registry rows. Regularization allows fitting on as few as one window."""
    return build_model_versions(
        servable(fit_window_models(bars, split_date, min_windows=1)),
        LINEAR,
        run_time,
        _JOB,
    )


def score_linear_models(
    models: DataFrame, bars: DataFrame, counts: DataFrame
) -> DataFrame:
    """Compute `test_rmse` and `naive_rmse` per model by backtesting the serving logic on all validation windows."""
    return (
        compute_backtest_errors(
            models.join(counts, "ticker"),
            filter_positive_closes(bars),
            F.col("last_seen"),
        )
        .groupBy(*MODEL_KEY, F.lit(LINEAR).alias("family"))
        .agg(
            root_mean_square(F.col("error")).alias("test_rmse"),
            root_mean_square(F.col("naive_error")).alias("naive_rmse"),
        )
    )


def _fit_networks(close: np.ndarray, before: np.ndarray) -> Iterator[dict]:
    validation_closes = close[before.sum() - INPUT_DAYS :]
    for family in FAMILIES:
        model = fit_network(family, DEFAULT_PARAMS, 0, close[before])
        yield {"family": family, "params": DEFAULT_PARAMS} | model.record(
            validation_closes
        )


def train_initial_networks(
    bars: DataFrame, split_date: date, run_time: datetime
) -> DataFrame:
    """Train one network per ticker and family, and return rows in the `NETWORKS` schema.

    Every ticker must have both training and validation windows.
    """
    closes = filter_positive_closes(bars).select(
        *schemas.BAR_KEY, "close", (F.col("date") < split_date).alias("before")
    )
    output_types = {
        field.name: field.dataType
        for field in schemas.NETWORKS
        if field.name not in MODEL_KEY
    }
    repartitioned = spread(
        closes, "ticker", min_tasks=closes.count() / _CLOSES_PER_TASK
    )
    networks = fit_per_ticker(repartitioned, _fit_networks, **output_types)
    return networks.withColumn("model_id", version_id(F.col("family"), run_time, _JOB))


def with_best_flag(scores: DataFrame) -> DataFrame:
    """Flag each ticker's model with the lowest `test_rmse` as `best`, breaking ties alphabetically by family."""
    sort_key = F.struct("test_rmse", "family")
    return scores.withColumn("best", sort_key == F.min(sort_key).over(DAILY.whole))


def summarize_scores(counts: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row per ticker in `counts`, with the RMSE of each family and the name of the best one."""
    rmse_by_family = {
        family: F.when(F.col("family") == family, F.col("test_rmse"))
        for family in (LINEAR, *FAMILIES)
    }
    pivoted_scores = scores.groupBy("ticker").agg(
        F.min_by("naive_rmse", "family").alias("naive_rmse"),
        *[
            F.max(rmse).alias(f"{family}_rmse")
            for family, rmse in rmse_by_family.items()
        ],
        F.max(F.when(F.col("best"), F.col("family"))).alias("best_family"),
    )
    return counts.drop("last_seen").join(pivoted_scores, "ticker", "left")
