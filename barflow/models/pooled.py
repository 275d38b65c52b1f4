"""Linear model pooled across all tickers that predicts the next return from technical indicators."""

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barflow.functions.numbers import clip, relative_change
from barflow.operators.features import with_features
from barflow.operators.series import DAILY, RETURN_LIMIT, filter_positive_closes
from barflow.schemas import DOUBLE, LONG, STRING, struct

_MODEL_SCHEMA = struct(
    term=STRING, coefficient=DOUBLE, n_train=LONG, n_valid=LONG, valid_rmse=DOUBLE
)

# Eigenvalues below this fraction of the feature scale are rounding noise and are excluded from the fit.
_RELATIVE_TOLERANCE = 1e-14


def _inputs() -> dict[str, Column]:
    """Return indicator features, normalized to remove the price level so that all tickers can share a model."""
    return {
        "ema_gap": relative_change("close", "EMA_10"),
        "macd": F.col("MACD") / F.col("close"),
        "sma_gap": relative_change("close", "SMA_20"),
        "spread": F.col("STD_20") / F.col("close"),
        "volume_change": relative_change("volume", "Prev_Volume"),
    }


def _covariances(moments: Row) -> np.ndarray:
    size = len(moments.means)
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = moments.covariances
    return upper + np.triu(upper, 1).T


def fit_indicator_model(bars: DataFrame, split_date: date) -> DataFrame:
    """Fit the pooled least-squares model and return one row per term.

    Bars whose next bar precedes `split_date` are used for training, and the rest for validation. A single
    aggregation computes each split's means and covariances, which are sufficient for both the fit and its
    validation RMSE. Only those two rows are collected to the driver.
    """
    features = _inputs()
    variables = [*features, "target"]
    lead_columns = {
        "target": clip(
            relative_change(DAILY.following("close"), "close"), RETURN_LIMIT
        ),
        "trains": DAILY.following("date") < split_date,
    }
    split_stats = (
        with_features(filter_positive_closes(bars).withColumns(lead_columns))
        .select(
            *[clip(value, 1.0).alias(name) for name, value in features.items()],
            *lead_columns
        )
        .dropna()
        .groupBy("trains")
        .agg(
            F.count("*").alias("n"),
            F.array(*map(F.avg, variables)).alias("means"),
            F.array(
                *[
                    F.covar_pop(*pair)
                    for pair in combinations_with_replacement(variables, 2)
                ]
            ).alias("covariances"),
        )
    )
    moments = {row.trains: row for row in split_stats.collect()}
    terms = (
        _solve_least_squares(
            [*features, "intercept"], moments[True], moments.get(False)
        )
        if True in moments
        else []
    )
    return bars.sparkSession.createDataFrame(
        pa.Table.from_pylist(terms, to_arrow_schema(_MODEL_SCHEMA)), _MODEL_SCHEMA
    )


def _solve_least_squares(terms: list[str], train: Row, valid: Row | None) -> list[dict]:
    """Return one row per term of the minimum-norm least-squares fit, given the training and validation moments."""
    means = np.array(train.means)
    covariances = _covariances(train)
    eigenvalues, eigenvectors = np.linalg.eigh(covariances[:-1, :-1])
    is_nonzero = eigenvalues > _RELATIVE_TOLERANCE * (
        eigenvalues.max() + means[:-1] @ means[:-1]
    )
    slopes = eigenvectors[:, is_nonzero] @ (
        covariances[-1, :-1] @ eigenvectors[:, is_nonzero] / eigenvalues[is_nonzero]
    )
    error_weights = np.append(slopes, -1.0)
    intercept = float(-means @ error_weights)

    metrics = {"n_train": train.n, "n_valid": 0}
    if valid is not None:
        bias = intercept + np.array(valid.means) @ error_weights
        variance = max(error_weights @ _covariances(valid) @ error_weights, 0.0)
        metrics |= {
            "n_valid": valid.n,
            "valid_rmse": float(np.sqrt(bias**2 + variance)),
        }
    return [
        {"term": term, "coefficient": value} | metrics
        for term, value in zip(terms, [*slopes, intercept])
    ]
