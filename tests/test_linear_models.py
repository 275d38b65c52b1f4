"""Tests for the linear models against a reference least-squares fit on each ticker's design matrix."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barflow.models.serving import linear_forecasts
from barflow.models.upkeep import train_challengers
from barflow.queries.workspace import RUN_TIME, SPLIT_DATE
from tests.support import (
    assert_same_rows,
    make_bars_df,
    day,
    collect_records,
    run_sql,
    series,
)


@pytest.fixture(scope="module")
def histories(market) -> dict[str, pd.DataFrame]:
    bars = run_sql(
        "FROM stored_bars WHERE isfinite(close) AND close > 0 ORDER BY date", market
    ).to_pandas()
    return {
        ticker: ticker_bars.set_index("date")
        for ticker, ticker_bars in bars.groupby("ticker")
    }


def build_lagged_examples(bars: pd.DataFrame, n_lags: int) -> pd.DataFrame:
    """Build examples where column 0 is the target return and column k is the return lagged by k bars."""
    returns = (bars.close / bars.close.shift() - 1).clip(-0.2, 0.2)
    return pd.DataFrame({lag: returns.shift(lag) for lag in range(n_lags + 1)}).dropna()


def splits(
    histories: dict, n_lags: int
) -> Iterator[tuple[str, pd.DataFrame, pd.DataFrame]]:
    for ticker, bars in histories.items():
        examples = build_lagged_examples(bars, n_lags)
        train_df = examples[examples.index < SPLIT_DATE]
        validation_df = examples[examples.index >= SPLIT_DATE]
        if len(train_df) >= 60 and len(validation_df):
            yield ticker, train_df, validation_df


def rms(errors: pd.Series) -> float:
    return float(np.sqrt(np.mean(errors**2)))


class ReferenceFit:
    def __init__(self, rows: pd.DataFrame, inputs, penalty: float = 0.0):
        self.inputs = list(inputs)
        centred = rows - rows.mean()
        design_matrix = np.vstack(
            [centred[self.inputs], np.sqrt(penalty) * np.eye(len(self.inputs))]
        )
        self.slopes = np.linalg.lstsq(
            design_matrix, np.pad(centred[0], (0, len(self.inputs))), rcond=None
        )[0].tolist()
        self.intercept = float(
            np.mean(rows[0] - rows[self.inputs].to_numpy() @ self.slopes)
        )

    def rmse(self, rows: pd.DataFrame) -> float:
        return rms(
            self.intercept + rows[self.inputs].to_numpy() @ self.slopes - rows[0]
        )

    def describe(self, train_df: pd.DataFrame) -> dict:
        return dict(
            n_train=len(train_df),
            intercept=self.intercept,
            slopes=self.slopes,
            train_rmse=self.rmse(train_df),
        )


def assert_fitted(actual: list[dict], expected: list[dict]) -> None:
    assert expected
    assert_same_rows(actual, expected)


def build_indicator_examples(bars: pd.DataFrame) -> pd.DataFrame:
    close = bars.close
    rolling_close = bars.close.rolling(20, min_periods=1)
    ema = {span: close.ewm(span=span, adjust=False).mean() for span in (10, 12, 26)}
    inputs = {
        "ema_gap": close / ema[10] - 1,
        "macd": (ema[12] - ema[26]) / close,
        "sma_gap": close / rolling_close.apply(np.mean, raw=True) - 1,
        "spread": close.rolling(20, min_periods=2).apply(
            lambda values: values.std(ddof=1), raw=True
        )
        / close,
        "volume_change": bars.volume / bars.volume.shift().replace(0, np.nan) - 1,
    }
    examples = pd.DataFrame(inputs).clip(-1, 1)
    examples[0] = (close.shift(-1) / close - 1).clip(-0.2, 0.2)
    return examples.set_index(bars.index.to_series().shift(-1)).dropna()


@pytest.fixture(scope="module")
def wave(spark):
    return make_bars_df(
        spark, series("WAVE", (100 + 3 * np.sin(np.arange(700) / 2)).tolist())
    )


def test_registered_model_forecasts_sine_wave(wave):
    registry_df = train_challengers(wave, day(600), RUN_TIME)
    (forecast,) = collect_records(
        linear_forecasts(wave.where(F.col("date") < day(650)), registry_df)
    )
    assert forecast["as_of"] == day(649)
    assert forecast["predicted"] == pytest.approx(
        100 + 3 * np.sin(np.arange(650, 655) / 2), abs=1.0
    )
