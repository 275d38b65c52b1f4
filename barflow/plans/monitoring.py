"""Jobs that publish scores, drift reports and the status of the daily runs."""

from datetime import date

from pyspark.sql import DataFrame

from barflow.models import scoring
from barflow.models.backtest import backtest_scores
from barflow.models.serving import model_validation_error
from barflow.operators.drift import population_stability
from barflow.operators.run_log import resume_points, step_health
from barflow.sources.reports import publish


def report_scores(forecasts: DataFrame, bars: DataFrame, report: str) -> DataFrame:
    """Publish each model's forecast error metrics."""
    return publish(
        scoring.score_models(scoring.forecast_pairs(forecasts, bars)), report
    )


def backtest_models(
    registry: DataFrame, bars: DataFrame, target: str, report: str
) -> DataFrame:
    """Publish each linear model's error metrics since training, and report the models that cannot be backtested."""
    publish(
        registry.select(
            "ticker", "model_id", model_validation_error().alias("reason")
        ).dropna(subset="reason"),
        report,
    )
    return publish(backtest_scores(registry, bars), target)


def report_data_drift(bars: DataFrame, report: str, split_date: date) -> DataFrame:
    """Publish the distribution drift of each ticker's closes, volumes and returns since `split_date`."""
    return publish(population_stability(bars, split_date), report)


def report_model_drift(
    forecasts: DataFrame,
    bars: DataFrame,
    registry: DataFrame,
    report: str,
    split_date: date,
) -> DataFrame:
    """Publish whether each deployed model's forecast accuracy has degraded since `split_date`."""
    return publish(
        scoring.deployed_drift(
            scoring.forecast_pairs(forecasts, bars), registry, split_date
        ),
        report,
    )


def report_step_health(log: DataFrame, report: str) -> DataFrame:
    """Publish run outcomes, row counts and durations per day and step."""
    return publish(step_health(log), report)


def report_resume_points(log: DataFrame, report: str) -> DataFrame:
    """Publish failed or interrupted steps, and whether they still need to be rerun."""
    return publish(resume_points(log), report)
