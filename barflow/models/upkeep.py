"""Model maintenance: retraining triggers and champion/challenger evaluation."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.labels import first_label
from barflow.functions.numbers import root_mean_square
from barflow.models.backtest import compute_backtest_errors
from barflow.models.registry import (
    PROMOTION_ERROR_RATIO,
    MIN_PAIRS,
    deployed_models,
    build_model_versions,
)
from barflow.models.serving import LINEAR
from barflow.models.window_linear import fit_window_models, servable


def retraining_reasons(
    tickers: DataFrame, registry: DataFrame, **drift_reports: DataFrame
) -> DataFrame:
    """Return (ticker, champion_id, reason) for every ticker, with a null reason if no retraining is needed.

    The reason is 'no_model' if no model is deployed. Otherwise it is the name of the first (ticker, drifted) report
    in `drift_reports` that detected drift.
    """
    status = tickers.join(deployed_models(registry), "ticker", "left")
    for name, report in drift_reports.items():
        status = status.join(
            report.select("ticker", F.col("drifted").alias(name)), "ticker", "left"
        )
    reason = first_label(
        {"no_model": F.col("model_id").isNull()}
        | {name: F.col(name) for name in drift_reports}
    )
    return status.select(
        "ticker", F.col("model_id").alias("champion_id"), reason.alias("reason")
    )


def train_challengers(
    bars: DataFrame, split_date: date, run_time: datetime
) -> DataFrame:
    """Train servable linear models on the bars before `split_date` and return their registry rows."""
    return build_model_versions(
        servable(fit_window_models(bars, split_date)), LINEAR, run_time
    )


def held_out_scores(
    challengers: DataFrame, champion_pairs: DataFrame, bars: DataFrame, split_date: date
) -> DataFrame:
    """Compute per-ticker RMSE over the challenger's holdout period, from `split_date` onward.

    `held_out_rmse` and `naive_rmse` score the challenger and the no-change forecast over the whole period.
    `champion_rmse` and `challenger_rmse` cover only the predictions that the champion actually served. A score based
    on fewer than `MIN_PAIRS` predictions is null.
    """
    champion_errors = champion_pairs.select(
        "ticker", "as_of", "horizon", F.col("error").alias("champion_error")
    )
    errors = {
        "held_out_rmse": F.col("error"),
        "naive_rmse": F.col("naive_error"),
        "champion_rmse": F.col("champion_error"),
        "challenger_rmse": F.when(F.isnotnull("champion_error"), F.col("error")),
    }
    scores = [
        F.when(F.count(err) >= MIN_PAIRS, root_mean_square(err)).alias(name)
        for name, err in errors.items()
    ]
    return (
        compute_backtest_errors(challengers, bars, F.lit(split_date))
        .join(champion_errors, ["ticker", "as_of", "horizon"], "left")
        .groupBy("ticker")
        .agg(*scores)
    )


def should_promote_challenger() -> Column:
    """Return whether the challenger beats the champion by the promotion margin.

    If there is no champion score, the challenger must beat the naive no-change forecast instead.
    """
    beats_champion = F.col("challenger_rmse") < PROMOTION_ERROR_RATIO * F.col(
        "champion_rmse"
    )
    return F.coalesce(beats_champion, F.col("held_out_rmse") < F.col("naive_rmse"))
