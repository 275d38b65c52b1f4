"""Jobs that build the feature table and keep it in sync with the bars."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow import schemas
from barflow.functions.numbers import is_finite
from barflow.operators.downloads import filter_by_tickers
from barflow.operators.features import (
    LOOKBACK,
    compute_features,
    continued_features,
    missing_features,
)
from barflow.operators.indicators import all_indicators
from barflow.operators.run_log import step_outcomes
from barflow.operators.series import DAILY
from barflow.operators.skew import broadcast_if_small
from barflow.plans.runs import Run
from barflow.session import checkpoint
from barflow.sources.reports import publish
from barflow.sources.tables import Table

logger = logging.getLogger(__name__)


def build_features(
    bars: DataFrame, features: Table, quarantine: str, tickers: DataFrame | None = None
) -> DataFrame:
    """Rebuild the feature table for `tickers` (default: all). Bars without a finite close are quarantined."""
    bars = filter_by_tickers(bars.select(schemas.FEATURE_INPUT.names), tickers)
    publish(bars.filter(~is_finite("close")), quarantine)
    return features.replace(compute_features(bars))


def append_features(
    bars: DataFrame,
    features: Table,
    tickers: DataFrame | None = None,
    label: str | None = None,
) -> DataFrame:
    """Append and return missing feature rows, creating the table if needed. Existing rows are left unchanged."""
    bars = filter_by_tickers(bars, tickers)
    new_features = (
        missing_features(bars, features.read())
        if features.exists()
        else compute_features(bars)
    )
    appended = features.append(new_features, label)
    logger.info("appended %d feature rows to %s", appended.count(), features.path)
    return appended


def append_features_logged(
    tickers: DataFrame, bars: DataFrame, features: Table, log: Table, run_id: int
) -> DataFrame:
    """Append missing feature rows as a step of a run, and log the status of each listed ticker."""
    run = Run(log, run_id)
    appended = append_features(bars, features, tickers, run.label)
    run.record("features", step_outcomes(tickers, bars, appended))
    return appended


def extend_features(bars: DataFrame, features: Table, tails: Table) -> DataFrame:
    """Append features using only new bars. Bars dated on or before their ticker's latest feature row are skipped.

    `tails` holds each ticker's most recent feature rows, so the cost of a run does not grow with the history.
    """
    if not features.exists():
        return features.append(compute_features(bars))
    return features.append(
        continued_features(bars, _load_current_tails(features, tails))
    )


def append_incremental_features(
    high_water_marks: DataFrame,
    new_bars: DataFrame,
    bars: Table,
    features: Table,
    tails: Table,
    label: str,
) -> DataFrame:
    """Append and return features after an incremental load has added `new_bars` to `bars` past `high_water_marks`.

    Tickers whose features were current through their latest usable bar, or that had no such bar, are computed from
    `tails`. History is read only if some tickers have stale features, and only from those tickers' buckets.
    """
    if not features.exists():
        appended = features.append(
            compute_features(filter_by_tickers(bars.read(), high_water_marks)), label
        )
        _load_current_tails(features, tails)
        return appended
    current_tails = _load_current_tails(features, tails)
    max_dates = current_tails.groupBy("ticker").agg(
        F.max("date").alias("latest_usable")
    )
    stale_tickers = high_water_marks.dropna(subset="latest_usable").join(
        max_dates, max_dates.columns, "left_anti"
    )
    stale_tickers = broadcast_if_small(stale_tickers.select("ticker"))
    new_features = continued_features(
        new_bars.join(stale_tickers, "ticker", "left_anti"), current_tails
    )
    if not stale_tickers.isEmpty():
        histories = [
            filter_by_tickers(
                table.read(table.layout.in_buckets_of(stale_tickers)), stale_tickers
            )
            for table in (bars, features)
        ]
        new_features = new_features.unionByName(missing_features(*histories))
    return features.append(new_features, label)


def _load_current_tails(features: Table, tails: Table) -> DataFrame:
    def get_lookback_rows(df: DataFrame) -> DataFrame:
        return DAILY.latest(df, LOOKBACK).drop("recency")

    tails.catch_up(
        features,
        get_lookback_rows,
        lambda stored, added: get_lookback_rows(stored.unionByName(added)),
    )
    return tails.read()


def refresh_features(bars: DataFrame, features: Table, changes: DataFrame) -> DataFrame:
    """Recompute each ticker's features from its earliest date in `changes` onward, and return the new rows.

    Only the affected partitions are overwritten, in a single write.
    """
    start_dates = broadcast_if_small(
        changes.groupBy("ticker").agg(F.min("date").alias("changed_from"))
    )
    is_affected = F.coalesce(F.col("date") >= F.col("changed_from"), F.lit(False))

    def filter_affected(df: DataFrame) -> DataFrame:
        return df.join(start_dates, "ticker").filter(is_affected).drop("changed_from")

    recomputed = checkpoint(
        filter_affected(compute_features(filter_by_tickers(bars, start_dates)))
    )
    partitions = features.layout.parts_of(
        recomputed.unionByName(filter_affected(features.read()))
    )
    unaffected = (
        features.read(features.layout.in_parts(partitions))
        .join(start_dates, "ticker", "left")
        .filter(~is_affected)
    )
    features.replace(
        unaffected.drop("changed_from").unionByName(recomputed), partitions
    )
    return recomputed


def publish_indicators(
    bars: DataFrame, target: str, tickers: DataFrame | None = None
) -> DataFrame:
    """Publish a wide table with every daily indicator for `tickers` (default: all)."""
    return publish(all_indicators(filter_by_tickers(bars, tickers)), target)
