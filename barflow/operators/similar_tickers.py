"""Find correlated tickers without an all-pairs comparison.

The correlation of two return series is the cosine similarity of their centred vectors. Locality-sensitive hashing
(LSH) puts similar vectors into the same bucket by hashing each to its nearest random direction (Andoni et al.,
"Practical and Optimal LSH for Angular Distance", 2015). Buckets are large and compared by matrix products, so a few
hash tables are enough and each series is shuffled only a few times, in half precision. Pairs that score near or
above the threshold become candidates, and the exact correlation is computed only for those.

Two tickers are compared on their common dates, and a smaller overlap lowers the similarity of their full vectors.
Newly listed, delisted or halted tickers therefore also probe their next nearest buckets (multi-probe LSH), with
more probes for more missing days. Tickers without gaps incur no extra cost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.numbers import pearson
from barflow.operators.correlations import return_series
from barflow.operators.series import (
    clipped_returns,
    closes_since,
    filter_positive_closes,
)
from barflow.operators.skew import TILE, assign_bucket_tiles, salted_join, spread
from barflow.session import checkpoint

_SEED = 7
_TABLES = 10
_TICKERS_PER_BUCKET = 1_000
_TILE_ROWS = 8_000
_STRIP_ROWS = 128

# Noise may reduce a qualifying pair's cosine to this fraction of the value implied by the threshold and date overlap.
_COSINE_SLACK = 0.95

# Probability that such a worst-case pair collides in none of the hash tables.
_MISS_RATE = 0.05

# Grid of cosine similarities for which probe counts are precomputed.
_COSINES = np.linspace(0, 1, 51)

# Minimum fraction of tickers that must have a return for a day to count as a market day.
_MARKET_SHARE = 0.1

# Tolerance for half-precision rounding, which changes a correlation by far less than this.
_ROUNDING_MARGIN = 0.005


@dataclass(frozen=True)
class _Calendar:
    """The days on which any ticker has a return, with a mask of market days."""

    days: np.ndarray
    on_market: np.ndarray

    @classmethod
    def of(cls, series: DataFrame, n_tickers: int) -> "_Calendar":
        day_counts = sorted(
            series.select(F.explode("days").alias("day"))
            .groupBy("day")
            .count()
            .collect()
        )
        days, counts = np.array(day_counts, np.int64).reshape(-1, 2).T
        return cls(days, counts >= _MARKET_SHARE * n_tickers)

    def align(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Align each ticker's returns to the calendar, with nulls for missing days."""
        for batch in batches:
            aligned = np.full((len(batch), len(self.days)), np.nan)
            row_idx = np.repeat(np.arange(len(batch)), batch["days"].map(len))
            aligned[
                row_idx, np.searchsorted(self.days, np.concatenate(batch["days"]))
            ] = np.concatenate(batch["returns"])
            yield batch[["ticker"]].assign(returns=list(aligned))

    def least_overlap(self, has_return: np.ndarray, min_days: int) -> np.ndarray:
        """Return each ticker's worst-case cosine-to-correlation ratio due to gaps, against tickers with no fewer days."""
        n_days = has_return.sum(axis=1, keepdims=True)
        n_market = self.on_market.sum()
        n_missing = (self.on_market & ~has_return).sum(axis=1, keepdims=True)
        n_other_days = np.maximum(np.arange(n_market + 1), n_days)
        return (
            np.clip(n_other_days - n_missing, min_days, n_days)
            / np.sqrt(n_days * n_other_days)
        ).min(axis=1)


@dataclass(frozen=True)
class _Hashing:
    """Multi-probe LSH with one bucket per table, random direction and sign. `probes` holds the probe count per cosine."""

    calendar: _Calendar
    threshold: float
    min_days: int
    directions: int
    probes: np.ndarray

    @classmethod
    def design(
        cls, calendar: _Calendar, n_tickers: int, threshold: float, min_days: int
    ) -> "_Hashing":
        """Choose LSH parameters that keep the bucket size roughly constant as the number of tickers grows."""
        n_directions = max(1, math.ceil(n_tickers / _TICKERS_PER_BUCKET / 2))
        query, noise = np.random.default_rng(_SEED).standard_normal(
            (2, 4_000, n_directions)
        )
        projections = _signed_projections(query)

        # The rank of a neighbour's bucket in the query's probe order has no closed form, so it is sampled.
        def estimate_probes(cosine: float) -> int:
            bucket = _signed_projections(
                cosine * query + math.sqrt(1 - cosine**2) * noise
            ).argmax(axis=1, keepdims=True)
            ranks = (
                projections >= np.take_along_axis(projections, bucket, axis=1)
            ).sum(axis=1)
            return math.ceil(np.quantile(ranks, 1 - _MISS_RATE ** (1 / _TABLES)))

        return cls(
            calendar,
            threshold,
            min_days,
            n_directions,
            np.array([estimate_probes(cosine) for cosine in _COSINES]),
        )

    def sign(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compute each ticker's vector and its buckets per table, nearest first. Hashing mean-imputes missing days."""
        for batch in batches:
            vectors = np.stack(batch["returns"])
            vectors -= np.nanmean(vectors, axis=1, keepdims=True)
            vectors /= np.nanstd(vectors, axis=1, keepdims=True)
            cosines = (
                _COSINE_SLACK
                * self.threshold
                * self.calendar.least_overlap(~np.isnan(vectors), self.min_days)
            )
            probe_counts = self.probes[np.searchsorted(_COSINES[1:], cosines)]
            imputed = np.nan_to_num(vectors)
            buckets = [[] for _ in probe_counts]
            for table in range(_TABLES):
                directions = np.random.default_rng([_SEED, table]).standard_normal(
                    (imputed.shape[1], self.directions)
                )
                ranked = (
                    np.argsort(-_signed_projections(imputed @ directions), axis=1)
                    * _TABLES
                    + table
                )
                for ticker_buckets, probe_order, n_probes in zip(
                    buckets, ranked, probe_counts
                ):
                    ticker_buckets.append(probe_order[:n_probes].tolist())
            # Centre on the median so typical returns keep their float16 precision when there is a large outlier.
            quantized = (vectors - np.nanmedian(vectors, axis=1, keepdims=True)).astype(
                np.float16
            )
            yield batch[["ticker"]].assign(
                vector=[vector.tobytes() for vector in quantized], buckets=buckets
            )


def _signed_projections(projections: np.ndarray) -> np.ndarray:
    return np.hstack([projections, -projections])


def find_correlated_pairs(
    bars: DataFrame, since: date, threshold: float = 0.8, min_days: int = 60
) -> DataFrame:
    """Find ticker pairs with a correlation of at least `threshold` over at least `min_days` common dates.

    Uses clipped returns from `since` onward. Only candidate selection is approximate: a few pairs may be missed, but
    every returned pair qualifies and its statistics are exact.
    """
    series = return_series(
        clipped_returns(closes_since(filter_positive_closes(bars), since)), min_days
    )
    series = checkpoint(series.where(F.array_min("returns") < F.array_max("returns")))
    n_tickers = series.count()
    calendar = _Calendar.of(series, n_tickers)
    aligned = checkpoint(
        series.mapInPandas(calendar.align, "ticker string, returns array<double>")
    )
    hashing = _Hashing.design(calendar, n_tickers, threshold, min_days)
    signed = checkpoint(
        aligned.mapInPandas(
            hashing.sign, "ticker string, vector binary, buckets array<array<int>>"
        )
    )
    return _true_correlations(_candidates(signed, hashing), aligned).where(
        (F.col("n_days") >= min_days) & (F.col("correlation") >= threshold)
    )


def _candidates(signed: DataFrame, hashing: _Hashing) -> DataFrame:
    """Generate candidate pairs.

    Each ticker is indexed in its nearest bucket per table and compared with the members of every bucket it probes.
    """

    def find_tile_pairs(tile: pd.DataFrame) -> pd.DataFrame:
        return _correlated_pairs_in_tile(
            tile, hashing.threshold - _ROUNDING_MARGIN, hashing.min_days
        )

    probes = signed.withColumn("buckets", F.explode("buckets")).select(
        "ticker", "vector", F.posexplode("buckets").alias("rank", "bucket")
    )
    tiles = assign_bucket_tiles(
        probes, "bucket", "ticker", F.col("rank") == 0, _TILE_ROWS
    ).drop("rank")
    pairs = (
        spread(tiles, "bucket", *TILE)
        .groupBy("bucket", *TILE)
        .applyInPandas(find_tile_pairs, "a string, b string")
    )
    return checkpoint(
        pairs.select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF("ticker_a", "ticker_b")
        .distinct()
    )


def _correlated_pairs_in_tile(
    tile: pd.DataFrame, threshold: float, min_days: int
) -> pd.DataFrame:
    """Return the tile's (query, member) ticker pairs whose correlation on their common days exceeds `threshold`."""
    vectors = (
        np.frombuffer(b"".join(tile["vector"]), np.float16)
        .reshape(len(tile), -1)
        .astype(np.float32)
    )
    values = np.nan_to_num(vectors)
    powers = np.stack([~np.isnan(vectors), values, np.square(values)])
    tickers = tile["ticker"].to_numpy()
    queries = np.flatnonzero(tile.seeker)
    members = np.flatnonzero(tile.member)
    has_b, b, b_squared = np.ascontiguousarray(powers[:, members].transpose(0, 2, 1))
    matches = [np.empty((0, 2), int)]
    for start in range(0, len(queries), _STRIP_ROWS):
        batch = queries[start : start + _STRIP_ROWS]
        has_a, a, a_squared = powers[:, batch]
        count = has_a @ has_b
        sum_a = a @ has_b
        sum_b = has_a @ b
        variance_product = (count * (a_squared @ has_b) - sum_a**2) * (
            count * (has_a @ b_squared) - sum_b**2
        )
        is_correlated = count * (a @ b) - sum_a * sum_b > threshold * np.sqrt(
            np.abs(variance_product)
        )
        row_idx, col_idx = np.unravel_index(
            np.flatnonzero(is_correlated & (count >= min_days)), is_correlated.shape
        )
        matches.append(np.column_stack([batch[row_idx], members[col_idx]]))
    pairs = np.concatenate(matches)
    return pd.DataFrame(tickers[pairs[pairs[:, 0] != pairs[:, 1]]], columns=["a", "b"])


def _true_correlations(pairs: DataFrame, aligned: DataFrame) -> DataFrame:
    keys = ["ticker_a", "ticker_b"]
    pair_tickers = pairs.select(
        *keys,
        F.xxhash64(*keys).alias("pair"),
        F.explode(F.array(*keys)).alias("ticker"),
    )
    return (
        salted_join(pair_tickers, aligned, ["ticker"], "inner", spread_by="pair")
        .groupBy(keys)
        .agg(
            F.min_by("returns", "ticker").alias("a"),
            F.max_by("returns", "ticker").alias("b"),
        )
        .select(*keys, F.inline(F.arrays_zip("a", "b")))
        .dropna()
        .groupBy(keys)
        .agg(F.count("*").alias("n_days"), pearson("a", "b").alias("correlation"))
    )
