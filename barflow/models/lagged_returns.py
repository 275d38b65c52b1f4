"""Linear autoregressive baseline that predicts a ticker's return from its lagged returns.

An example is a clipped daily return with a full set of lags, where lag 1 is the most recent. Examples dated before
`split_date` form the training set and the rest form the validation set.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from barflow.models.least_squares import (
    LinearFit,
    fit_per_ticker,
    least_squares,
    reduce_rows,
    ridge_slopes,
    root_mean_square,
    solve_reduced,
)
from barflow.operators.series import DAILY, clipped_returns
from barflow.schemas import DATE, DOUBLE, DOUBLE_ARRAY, INT, LONG

BASELINE_LAGS = 5
MIN_TRAINING_EXAMPLES = 60

# A lag is added only if it brings the validation RMSE below this fraction of its current value.
_IMPROVEMENT_RATIO = 0.999

# Validation errors within this tolerance are treated as tied.
_TIE_TOLERANCE = 1e-12


class _Examples(NamedTuple):
    inputs: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, returns: np.ndarray, n_lags: int) -> "_Examples":
        if len(returns) <= n_lags:
            return cls(np.empty((0, n_lags)), np.empty(0))
        return cls(sliding_window_view(returns[:-1], n_lags)[:, ::-1], returns[n_lags:])

    def take(self, rows: np.ndarray | slice) -> "_Examples":
        return _Examples(self.inputs[rows], self.targets[rows])

    def with_lags(self, lags: Sequence[int]) -> "_Examples":
        return _Examples(self.inputs[:, [lag - 1 for lag in lags]], self.targets)


def _train_and_validate(
    bars: DataFrame,
    split_date: date,
    n_lags: int,
    evaluate: Callable[[_Examples, _Examples], Iterator[dict]],
    **columns: DataType,
) -> DataFrame:
    """Run `evaluate(train, valid)` for every ticker with enough training and validation examples."""

    def fit(daily_return: np.ndarray, trains: np.ndarray) -> Iterator[dict]:
        examples = _Examples.of(daily_return, n_lags)
        trains = trains[n_lags:]
        if MIN_TRAINING_EXAMPLES <= trains.sum() < len(trains):
            yield from evaluate(examples.take(trains), examples.take(~trains))

    return fit_per_ticker(
        clipped_returns(bars).withColumn("trains", F.col("date") < split_date),
        fit,
        **columns,
    )


def evaluate_baselines(
    bars: DataFrame, split_date: date, n_lags: int = BASELINE_LAGS
) -> DataFrame:
    """Return each ticker's fitted baseline and its errors, along with the validation RMSE of always predicting 0."""

    def evaluate(train: _Examples, valid: _Examples) -> Iterator[dict]:
        model = least_squares(*train)
        yield model._asdict() | {
            "n_train": len(train.targets),
            "n_valid": len(valid.targets),
            "train_rmse": model.rmse(*train),
            "valid_rmse": model.rmse(*valid),
            "naive_rmse": root_mean_square(valid.targets),
        }

    metrics = dict(train_rmse=DOUBLE, valid_rmse=DOUBLE, naive_rmse=DOUBLE)
    return _train_and_validate(
        bars,
        split_date,
        n_lags,
        evaluate,
        n_train=LONG,
        n_valid=LONG,
        intercept=DOUBLE,
        slopes=DOUBLE_ARRAY,
        **metrics,
    )


def select_lags(bars: DataFrame, split_date: date, n_lags: int = 10) -> DataFrame:
    """Run forward selection, returning one row per ticker and step (`round_no`) with the selected `lags` and model.

    Step 0 is intercept-only. Each later step adds the lag that reduces validation RMSE most, preferring the lowest
    lag on a tie. Selection stops when no lag meets `_IMPROVEMENT_RATIO`.
    """

    def evaluate(train: _Examples, valid: _Examples) -> Iterator[dict]:
        reduced = reduce_rows(*train)

        def fit_lags(lags: list[int]) -> dict:
            model = solve_reduced(reduced[:, [0, *lags, -1]])
            return model._asdict() | {
                "lags": lags,
                "valid_rmse": model.rmse(*valid.with_lags(lags)),
            }

        current = fit_lags([])
        yield current
        while unused := [
            lag for lag in range(1, n_lags + 1) if lag not in current["lags"]
        ]:
            best = min(
                (fit_lags([*current["lags"], lag]) for lag in unused),
                key=lambda result: result["valid_rmse"],
            )
            if best["valid_rmse"] >= _IMPROVEMENT_RATIO * current["valid_rmse"]:
                break
            current = best
            yield current

    steps = _train_and_validate(
        bars,
        split_date,
        n_lags,
        evaluate,
        lags=ArrayType(INT),
        intercept=DOUBLE,
        slopes=DOUBLE_ARRAY,
        valid_rmse=DOUBLE,
    )
    return steps.withColumns(
        {"round_no": F.size("lags"), "added_lag": F.try_element_at("lags", F.lit(-1))}
    )


def tune_ridge(
    bars: DataFrame,
    split_date: date,
    lookbacks: Sequence[int] = (5, 20, 60),
    penalties: Sequence[float] = (0.001, 0.01, 0.1),
) -> DataFrame:
    """Grid-search ridge models, fitting one per ticker, lookback and penalty on the same examples.

    `best` flags each ticker's lowest validation RMSE. Ties go to the shortest lookback, then the largest penalty.
    """

    def evaluate(train: _Examples, valid: _Examples) -> Iterator[dict]:
        input_means = train.inputs.mean(axis=0)
        target_mean = train.targets.mean()
        centred = train.inputs - input_means
        gram = centred.T @ centred
        moments = centred.T @ (train.targets - target_mean)
        for lookback in lookbacks:
            lag_slice = slice(lookback)
            for penalty in penalties:
                slopes = ridge_slopes(
                    gram[lag_slice, lag_slice], moments[lag_slice], penalty
                )
                model = LinearFit(
                    float(target_mean - input_means[lag_slice] @ slopes), slopes
                )
                valid_rmse = model.rmse(valid.inputs[:, lag_slice], valid.targets)
                yield model._asdict() | {
                    "lookback": lookback,
                    "penalty": penalty,
                    "valid_rmse": valid_rmse,
                }

    output_types = dict(
        lookback=INT,
        penalty=DOUBLE,
        valid_rmse=DOUBLE,
        intercept=DOUBLE,
        slopes=DOUBLE_ARRAY,
    )
    rank_window = DAILY.whole.orderBy(F.desc("_lowest"), "lookback", F.desc("penalty"))
    return (
        _train_and_validate(bars, split_date, max(lookbacks), evaluate, **output_types)
        .withColumn(
            "_lowest",
            F.col("valid_rmse") - F.min("valid_rmse").over(DAILY.whole)
            <= _TIE_TOLERANCE,
        )
        .withColumn("best", F.row_number().over(rank_window) == 1)
        .drop("_lowest")
    )


def walk_forward(bars: DataFrame, n_lags: int = BASELINE_LAGS) -> DataFrame:
    """Run walk-forward validation of the baseline per ticker and month, training on all earlier months."""

    def fit(daily_return: np.ndarray, month: np.ndarray) -> Iterator[dict]:
        examples = _Examples.of(daily_return, n_lags)
        reduced_train = None
        for month_start, start, count in zip(
            *np.unique(month[n_lags:], return_index=True, return_counts=True)
        ):
            test = examples.take(slice(start, start + count))
            if start >= MIN_TRAINING_EXAMPLES:
                yield {
                    "month_start": month_start.item(),
                    "n_train": start,
                    "n_test": count,
                    "test_rmse": solve_reduced(reduced_train).rmse(*test),
                    "naive_rmse": root_mean_square(test.targets),
                }
            reduced_train = reduce_rows(*test, reduced_train)

    returns = clipped_returns(bars).withColumn("month", F.trunc("date", "month"))
    return fit_per_ticker(
        returns,
        fit,
        month_start=DATE,
        n_train=LONG,
        n_test=LONG,
        test_rmse=DOUBLE,
        naive_rmse=DOUBLE,
    )


def fit_baselines(bars: DataFrame, n_lags: int = BASELINE_LAGS) -> DataFrame:
    """Fit the baseline on the full history of every ticker with enough examples."""

    def fit(daily_return: np.ndarray) -> Iterator[dict]:
        examples = _Examples.of(daily_return, n_lags)
        if len(examples.targets) >= MIN_TRAINING_EXAMPLES:
            model = least_squares(*examples)
            yield model._asdict() | {
                "n_train": len(examples.targets),
                "train_rmse": model.rmse(*examples),
            }

    return fit_per_ticker(
        clipped_returns(bars),
        fit,
        n_train=LONG,
        intercept=DOUBLE,
        slopes=DOUBLE_ARRAY,
        train_rmse=DOUBLE,
    )
