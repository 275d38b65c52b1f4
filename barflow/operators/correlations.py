"""Exact Pearson correlations between features and next-bar returns, and between tickers in a list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow import schemas
from barflow.functions.labels import unpivot_columns
from barflow.functions.numbers import pearson, relative_change
from barflow.operators.downloads import filter_by_tickers
from barflow.operators.features import with_features
from barflow.operators.series import DAILY, Series, filter_positive_closes, with_returns
from barflow.operators.skew import repartition_for_windows, salted_join, spread

# Minimum number of observations required to report a correlation.
MIN_OBSERVATIONS = 20

_MEMBER_SERIES = Series(("file_id",), ("ticker",))
_SERIES_PER_JOIN_TASK = 2_000

# Squared deviations totaling less than this fraction of the sum of squares are rounding error in a constant series.
_VARIANCE_TOLERANCE = 1e-13


def feature_correlations(bars: DataFrame) -> DataFrame:
    """Compute each feature's correlation with the next bar's return, per ticker."""
    bars = repartition_for_windows(bars, DAILY)
    df = filter_positive_closes(bars).withColumn(
        "target", relative_change(DAILY.following("close"), "close")
    )
    features = unpivot_columns(
        {name: F.col(name).cast("double") for name in schemas.INDICATORS.names},
        "feature",
    )
    return (
        with_features(df)
        .select("ticker", "target", features)
        .where(F.col("value").isNotNull() & F.col("target").isNotNull())
        .groupBy("ticker", "feature")
        .agg(
            F.count("*").alias("n_rows"),
            pearson("value", "target").alias("correlation"),
        )
        .where(F.col("n_rows") >= MIN_OBSERVATIONS)
    )


def return_series(returns: DataFrame, min_days: int) -> DataFrame:
    """Collect aligned `days` (since the epoch) and `returns` arrays per ticker with at least `min_days` returns."""
    return (
        returns.where(F.col("daily_return").isNotNull())
        .groupBy("ticker")
        .agg(
            F.collect_list(
                F.struct(F.unix_date("date").alias("day"), "daily_return")
            ).alias("series")
        )
        .where(F.size("series") >= min_days)
        .select(
            "ticker",
            F.col("series.day").alias("days"),
            F.col("series.daily_return").alias("returns"),
        )
    )


def list_correlations(
    members: DataFrame, bars: DataFrame, tile_size: int = 64
) -> DataFrame:
    """Compute the daily return correlation matrix for each list in `members`, given as distinct (file_id, ticker).

    Each matrix is computed in tiles of at most `tile_size` tickers per side. A series is shuffled once per tile
    rather than once per pair, and a large list is parallelized across as many tasks as it has tiles.
    """
    member_bars = filter_by_tickers(
        filter_positive_closes(bars), members.select("ticker").distinct()
    )
    series = return_series(with_returns(member_bars), MIN_OBSERVATIONS)
    n_blocks = F.ceil(F.count("*").over(_MEMBER_SERIES.whole) / tile_size)
    blocks = members.withColumns(
        {"n_blocks": n_blocks, "block": _MEMBER_SERIES.position() % n_blocks}
    )
    tile_keys = ["file_id", "line", "column"]
    tiled_df = (
        salted_join(
            blocks,
            series,
            ["ticker"],
            "inner",
            spread_by="file_id",
            rows_per_part=_SERIES_PER_JOIN_TASK,
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns(
            {
                "line": F.least("block", "partner"),
                "column": F.greatest("block", "partner"),
            }
        )
    )
    return (
        spread(tiled_df, *tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(
            _correlate_tile,
            "file_id bigint, one string, other string, n_days bigint, correlation double",
        )
        .where(F.col("n_days") >= MIN_OBSERVATIONS)
        .select(
            "file_id",
            F.least("one", "other").alias("ticker_a"),
            F.greatest("one", "other").alias("ticker_b"),
            "n_days",
            "correlation",
        )
    )


def _correlate_tile(tile: pa.Table) -> pa.Table:
    """Correlate ticker pairs within one block (diagonal tile) or across two blocks (off-diagonal tile)."""
    n_days, correlation = _correlation_matrix(
        tile["days"].to_numpy(), tile["returns"].to_numpy()
    )
    left_idx, right_idx = np.triu_indices(len(tile), 1)
    pair_mask = (
        tile["partner"].to_numpy()[left_idx] == tile["block"].to_numpy()[right_idx]
    )
    left_idx = left_idx[pair_mask]
    right_idx = right_idx[pair_mask]
    return pa.table(
        {
            "file_id": tile["file_id"].take(left_idx),
            "one": tile["ticker"].take(left_idx),
            "other": tile["ticker"].take(right_idx),
            "n_days": n_days[left_idx, right_idx].astype(np.int64),
            "correlation": pa.array(correlation[left_idx, right_idx], from_pandas=True),
        }
    )


def _correlation_matrix(
    days: np.ndarray, returns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise counts of overlapping days and correlations over them (NaN if either series is constant)."""
    unique_days, day_idx = np.unique(np.concatenate(days), return_inverse=True)
    indices = np.repeat(np.arange(len(days)), [len(arr) for arr in days]), day_idx
    present, values = np.zeros((2, len(days), len(unique_days)))
    present[indices] = 1
    # Center each series on its median to preserve precision in the sums of squares and make a constant one exactly 0.
    values[indices] = np.concatenate(
        [arr - np.partition(arr, len(arr) // 2)[len(arr) // 2] for arr in returns]
    )

    count = present @ present.T
    sums = values @ present.T
    sum_sq = np.square(values) @ present.T
    with np.errstate(invalid="ignore", divide="ignore"):
        centered_sum_sq = sum_sq - np.square(sums) / count
        norms = np.sqrt(
            np.where(
                centered_sum_sq > _VARIANCE_TOLERANCE * sum_sq, centered_sum_sq, np.nan
            )
        )
        return count, (values @ values.T - sums * sums.T / count) / (norms * norms.T)
