"""Tests for training, tuning, deploying and serving the convolutional and recurrent forecasting models."""

import tracemalloc

import numpy as np
import pytest
from barflow.models import first_models
from barflow.plans.serving import forecast_with_networks
from barflow.queries.workspace import RUN_TIME
from tests.support import make_bars_df, day, run_sql, series

FAST_TRAINING_PARAMS = {"units": 8, "dropout": 0.0, "learning_rate": 0.03}


def make_sine_wave(start: int, end: int) -> list[float]:
    return (100 + 3 * np.sin(np.arange(start, end) / 2)).tolist()


def measure_peak_memory(func) -> int:
    """Return the peak memory allocated by `func`, in bytes, after one warm-up call."""
    func()
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_initial_training_partition_count_scales_with_close_count(spark, monkeypatch):
    monkeypatch.setattr(first_models, "_CLOSES_PER_TASK", 2)
    bars_df = make_bars_df(
        spark, *[series(ticker, make_sine_wave(0, 100)) for ticker in "ABCDEF"]
    )
    assert (
        first_models.train_initial_networks(
            bars_df, day(80), RUN_TIME
        ).rdd.getNumPartitions()
        >= 300
    )


def make_trial(
    trial_id: int,
    ticker: str,
    family: str,
    status: str,
    *losses: float,
    params=FAST_TRAINING_PARAMS
) -> dict:
    return dict(
        trial_id=trial_id,
        ticker=ticker,
        family=family,
        status=status,
        val_loss=list(losses),
        params=params,
    )
