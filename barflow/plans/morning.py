"""The daily pre-market pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame

from barflow.functions.numbers import is_finite
from barflow.operators import increments
from barflow.operators.downloads import with_audit_timestamps
from barflow.operators.run_log import step_outcomes
from barflow.operators.training_data import join_features
from barflow.plans.features import append_incremental_features
from barflow.plans.loading import get_high_water_marks
from barflow.plans.runs import Run
from barflow.sources.tables import Table


def run_morning(
    tickers: DataFrame,
    feed: DataFrame,
    history: DataFrame,
    bars: Table,
    latest_dates: Table,
    features: Table,
    tails: Table,
    training: Table,
    unusable_bars: Table,
    log: Table,
    run_time: datetime,
) -> DataFrame:
    """Append new bars, update the features, then append and return the new training rows.

    Every write is tagged with the run's label, which makes the run idempotent: a rerun with the same `run_time` skips
    completed writes and passes the same rows to the next step.

    After the first run, `latest_dates` and `tails` are read instead of the full history. Any job that changes
    historical bars must be followed by `refresh_features`.
    """
    run = Run.at(log, run_time)

    with run.step("sourcing", tickers) as log_outcomes:
        high_water_marks = get_high_water_marks(tickers, bars, latest_dates, run.label)
        new_bars = bars.append(
            with_audit_timestamps(
                increments.due_bars(high_water_marks, feed, history, run_time.date()),
                run_time,
            ),
            run.label,
        )
        log_outcomes(
            increments.increment_status(high_water_marks, new_bars).withColumnRenamed(
                "n_new", "n_rows"
            )
        )
    tickers_with_bars = (
        high_water_marks.dropna(subset="latest_date")
        .select("ticker")
        .union(new_bars.select("ticker"))
    )

    with run.step("features", tickers) as log_outcomes:
        unusable_bars.append(new_bars.filter(~is_finite("close")), run.label)
        new_features = append_incremental_features(
            high_water_marks, new_bars, bars, features, tails, run.label
        )
        log_outcomes(step_outcomes(tickers, tickers_with_bars, new_features))

    with run.step("ingestion", tickers) as log_outcomes:
        new_training_rows = training.append(
            join_features(new_bars, new_features), run.label
        )
        log_outcomes(step_outcomes(tickers, tickers_with_bars, new_training_rows))
    return new_training_rows
