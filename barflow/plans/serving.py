"""Daily batch inference jobs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.times import timestamp_ntz_literal
from barflow.functions.trading_days import TradingCalendar
from barflow.models.layers import FAMILIES
from barflow.models.networks import predict_next_closes
from barflow.models.registry import MODEL_KEY, deployed_models
from barflow.models.serving import dashboard_rows, linear_forecasts, unserved_tickers
from barflow.operators.offsets import with_offsets
from barflow.plans.runs import run_label
from barflow.session import checkpoint
from barflow.sources.reports import hide_previous_versions, publish
from barflow.sources.tables import Table

_IDS_PER_SECOND = 10**9


def feed_dashboard(
    bars: DataFrame,
    registry: DataFrame,
    calendar: TradingCalendar,
    target: str,
    report: str,
) -> DataFrame:
    """Publish the dashboard table, replacing the previous version, and report the tickers without predictions."""
    dashboard = publish(dashboard_rows(bars, registry, calendar), target)
    hide_previous_versions(bars.sparkSession, target)
    publish(unserved_tickers(bars, dashboard), report)
    return dashboard


def forecast_with_linear_models(
    bars: DataFrame, registry: DataFrame, forecasts: Table, run_time: datetime
) -> DataFrame:
    """Log and return close forecasts from every linear model, so candidates can be scored alongside deployed models.

    Models that have already forecast from their ticker's latest bar are skipped, so reruns are idempotent.
    """
    join_keys = [*MODEL_KEY, "as_of"]
    new_forecasts = linear_forecasts(bars, registry).join(
        forecasts.read().select(join_keys).distinct(), join_keys, "left_anti"
    )
    return forecasts.append(_with_forecast_metadata(new_forecasts, forecasts, run_time))


def forecast_with_networks(
    bars: DataFrame,
    registry: DataFrame,
    networks: DataFrame,
    forecasts: Table,
    report: str,
    run_time: datetime,
    candidates: bool = False,
) -> DataFrame:
    """Log and return close forecasts from deployed networks, or from all registered networks if `candidates` is set.

    The report lists the networks that produced no forecast because of missing weights or too few closes.
    """
    models = registry if candidates else deployed_models(registry, "family")
    requested_models = models.filter(F.col("family").isin(*FAMILIES)).select(MODEL_KEY)
    predictions = predict_next_closes(
        networks.join(requested_models, MODEL_KEY, "left_semi"), bars
    )
    appended = forecasts.append(
        _with_forecast_metadata(predictions, forecasts, run_time),
        run_label("networks", run_time),
    )

    skipped_models = requested_models.join(appended, MODEL_KEY, "left_anti")
    models_with_weights = networks.select(
        *MODEL_KEY, F.lit("too_few_closes").alias("reason")
    )
    publish(
        skipped_models.join(models_with_weights, MODEL_KEY, "left").fillna(
            "no_weights", "reason"
        ),
        report,
    )
    return appended


def _with_forecast_metadata(
    predictions: DataFrame, forecasts: Table, run_time: datetime
) -> DataFrame:
    """Add `made_at` and a unique `forecast_id` that increases with it, as scoring treats the highest ID as latest."""
    base_id = int((run_time - datetime(1970, 1, 1)).total_seconds()) * _IDS_PER_SECOND
    used_id_count = (
        forecasts.read()
        .filter(F.col("forecast_id").between(base_id, base_id + _IDS_PER_SECOND - 1))
        .count()
    )
    numbered = with_offsets(
        checkpoint(predictions), "forecast_id", F.lit(1), "model_id"
    )
    return numbered.withColumns(
        {
            "forecast_id": F.col("forecast_id") + base_id + used_id_count,
            "made_at": timestamp_ntz_literal(run_time),
        }
    )
