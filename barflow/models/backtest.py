"""Backtesting of linear models on historical closes, so they can be scored without logged forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.numbers import root_mean_square
from barflow.models.registry import MODEL_KEY
from barflow.models.serving import valid_linear_models, recursive_forecast
from barflow.operators.series import DAILY, filter_finite_closes, collect_sorted_by_date
from barflow.operators.skew import salted_join, spread
from barflow.operators.training_data import HORIZON, INPUT_DAYS

_MODELS_PER_JOIN_TASK = 2_000


def compute_backtest_errors(
    models: DataFrame, bars: DataFrame, since: Column
) -> DataFrame:
    """Return (ticker, model_id, as_of, horizon, error, naive_error) for each full window with `as_of` >= `since`.

    Each model is joined to one row of its ticker's closes, bounded in size by the calendar, and repartitioned before
    exploding into windows. This avoids shuffling windows and lets the models of one ticker run in parallel.
    """
    models = models.select(*MODEL_KEY, "intercept", "weights", since.alias("since"))
    history = (
        filter_finite_closes(bars)
        .join(models.groupBy("ticker").agg(F.min("since").alias("earliest")), "ticker")
        .withColumn(
            "too_old", DAILY.following("date", INPUT_DAYS - 1) < F.col("earliest")
        )
        .filter("too_old IS NOT TRUE")
        .groupBy("ticker")
        .agg(collect_sorted_by_date("close").alias("bars"))
        .filter(F.size("bars") >= INPUT_DAYS + HORIZON)
        .select("ticker", "bars.date", "bars.close")
    )
    origin = F.col("origin")
    horizon = F.col("step") + 1
    actual = F.element_at("close", INPUT_DAYS + horizon)
    inputs = F.reverse(F.slice("close", 1, INPUT_DAYS))
    return (
        spread(
            salted_join(
                models, history, ["ticker"], "inner", "model_id", _MODELS_PER_JOIN_TASK
            ),
            "model_id",
        )
        .withColumn(
            "origin",
            F.explode(F.sequence(F.lit(INPUT_DAYS), F.size("close") - HORIZON)),
        )
        .withColumn("as_of", F.element_at("date", origin))
        .filter(F.col("as_of") >= F.col("since"))
        .withColumn(
            "close", F.slice("close", origin - (INPUT_DAYS - 1), INPUT_DAYS + HORIZON)
        )
        .select(
            "*", F.posexplode(recursive_forecast(inputs)).alias("step", "prediction")
        )
        .select(
            *MODEL_KEY,
            "as_of",
            horizon.alias("horizon"),
            (F.col("prediction") - actual).alias("error"),
            (F.element_at("close", INPUT_DAYS) - actual).alias("naive_error"),
        )
    )


def backtest_scores(registry: DataFrame, bars: DataFrame) -> DataFrame:
    """Return model and naive (no-change) RMSE per valid linear model and horizon, from its training date onward."""
    models = valid_linear_models(registry)
    scores = (
        compute_backtest_errors(models, bars, F.to_date("trained_at"))
        .groupBy("model_id", "horizon")
        .agg(
            F.count("*").alias("n_origins"),
            root_mean_square(F.col("error")).alias("rmse"),
            root_mean_square(F.col("naive_error")).alias("naive_rmse"),
        )
    )
    spine = models.select(
        "model_id",
        F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("horizon"),
        "ticker",
    )
    return spine.join(scores, ["model_id", "horizon"], "left").fillna(0, "n_origins")
