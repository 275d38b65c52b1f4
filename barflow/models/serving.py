"""Batch inference for registered linear models, and the dataset behind the dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.labels import first_label
from barflow.functions.numbers import dot, is_finite
from barflow.functions.trading_days import TradingCalendar
from barflow.models.registry import MODEL_KEY, deployed_models
from barflow.operators.series import DAILY, filter_finite_closes, collect_sorted_by_date
from barflow.operators.skew import salted_join
from barflow.operators.training_data import HORIZON, INPUT_DAYS, build_inference_windows

LINEAR = "linear"


def recursive_forecast(closes: Column) -> Column:
    """Forecast the next `HORIZON` closes in chronological order, using the `intercept` and `weights` columns.

    `closes` must be ordered newest first. Each prediction is fed back as an input to the next step.
    """

    def predict_next(history: Column, _: Column) -> Column:
        return F.array_prepend(
            history,
            F.col("intercept") + dot("weights", F.slice(history, 1, INPUT_DAYS)),
        )

    extended = F.aggregate(F.sequence(F.lit(1), F.lit(HORIZON)), closes, predict_next)
    return F.reverse(F.slice(extended, 1, HORIZON))


def model_validation_error() -> Column:
    """Return the reason a registry row cannot be used by `recursive_forecast`, or null if it is valid."""
    return first_label(
        {
            "not_linear": F.col("family") != LINEAR,
            "bad_intercept": ~is_finite("intercept"),
            "wrong_number_of_weights": ~F.array_size("weights").eqNullSafe(INPUT_DAYS),
            "bad_weights": ~F.forall("weights", is_finite),
        }
    )


def valid_linear_models(registry: DataFrame) -> DataFrame:
    """Return the linear models with a finite intercept and a finite weight for each close in the input window."""
    return registry.filter(
        (F.col("family") == LINEAR) & F.isnull(model_validation_error())
    )


def serving_models(registry: DataFrame) -> DataFrame:
    """Return the most recently deployed valid linear model for each ticker."""
    return deployed_models(valid_linear_models(registry), "intercept", "weights")


def linear_forecasts(bars: DataFrame, registry: DataFrame) -> DataFrame:
    """Forecast from the latest closes with every valid linear model, deployed or not.

    Returns (ticker, model_id, as_of, predicted).
    """
    latest_windows = build_inference_windows(filter_finite_closes(bars))
    inputs = salted_join(
        valid_linear_models(registry),
        latest_windows,
        ["ticker"],
        "inner",
        spread_by="model_id",
    )
    return inputs.select(
        *MODEL_KEY, "as_of", recursive_forecast(F.reverse("closes")).alias("predicted")
    )


def dashboard_rows(
    bars: DataFrame, registry: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Return each ticker's recent closes (step <= 0) and, given a full window and a model, forecasts (step >= 1)."""

    def build_point(step: Column, bar: Column, model_id: Column) -> Column:
        day = bar["date"].alias("date")
        close = bar["close"].alias("close")
        return F.struct(step.alias("step"), day, close, model_id.alias("model_id"))

    actuals = F.transform(
        "past", lambda bar, lag: build_point(-lag, bar, F.lit(None).cast("long"))
    )
    forecasts = F.transform(
        F.arrays_zip(
            calendar.days_after(F.col("past")[0]["date"], HORIZON).alias("date"),
            recursive_forecast(F.col("past.close")).alias("close"),
        ),
        lambda bar, step: build_point(step + 1, bar, F.col("model_id")),
    )
    can_forecast = F.col("model_id").isNotNull() & (F.size("past") == INPUT_DAYS)
    return (
        DAILY.latest(filter_finite_closes(bars), INPUT_DAYS)
        .groupBy("ticker")
        .agg(F.reverse(collect_sorted_by_date("close")).alias("past"))
        .join(serving_models(registry), "ticker", "left")
        .select(
            "ticker",
            F.inline(
                F.when(can_forecast, F.concat(actuals, forecasts)).otherwise(actuals)
            ),
        )
    )


def unserved_tickers(bars: DataFrame, dashboard: DataFrame) -> DataFrame:
    """Return the tickers in `bars` that have no forecasts on the dashboard, with the reason."""
    row_counts = dashboard.groupBy("ticker").count()
    reason = F.when(F.col("count") == INPUT_DAYS, "no_usable_model").otherwise(
        "too_few_closes"
    )
    return (
        bars.select("ticker")
        .distinct()
        .join(row_counts, "ticker", "left")
        .filter(F.coalesce("count", F.lit(0)) <= INPUT_DAYS)
        .select("ticker", reason.alias("reason"))
    )
