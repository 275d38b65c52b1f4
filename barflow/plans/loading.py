"""Jobs that load and maintain the bar table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.labels import first_label
from barflow.functions.symbols import normalize_symbol
from barflow.operators import increments, quality
from barflow.operators.downloads import (
    get_earliest_records,
    filter_keyed_downloads,
    get_missing_key_downloads,
    get_latest_records,
    get_latest_downloads,
    filter_by_tickers,
    with_audit_timestamps,
)
from barflow.operators.revisions import merge_revisions, real_changes
from barflow.operators.skew import broadcast_if_small
from barflow.plans.runs import run_label
from barflow.session import checkpoint
from barflow.sources.reports import publish
from barflow.sources.tables import Table


def load_history(
    tickers: DataFrame,
    history: DataFrame,
    bars: Table,
    rejects: Table,
    run_time: datetime,
    reset: bool = False,
) -> None:
    """Load the listed tickers' full history. Existing bars are kept unless `reset` overwrites the table."""
    rejects.insert_missing(get_missing_key_downloads(history))
    new_bars = with_audit_timestamps(
        filter_by_tickers(
            get_earliest_records(filter_keyed_downloads(history)), tickers
        ),
        run_time,
    )
    if reset:
        bars.replace(new_bars)
    else:
        bars.insert_missing(new_bars)


def reload_tickers(
    tickers: DataFrame, history: DataFrame, bars: Table, run_time: datetime
) -> None:
    """Replace listed tickers' bars with their latest download in one write. Tickers with no download are unchanged."""
    new_bars = checkpoint(
        with_audit_timestamps(
            filter_by_tickers(
                get_latest_downloads(filter_keyed_downloads(history)), tickers
            ),
            run_time,
        )
    )
    reloaded_tickers = broadcast_if_small(new_bars.select("ticker").distinct())
    stale_bars = filter_by_tickers(
        bars.read(bars.layout.in_buckets_of(reloaded_tickers)), reloaded_tickers
    )
    partitions = bars.layout.parts_of(
        stale_bars.unionByName(new_bars, allowMissingColumns=True)
    )
    unaffected = bars.read(bars.layout.in_parts(partitions)).join(
        reloaded_tickers, "ticker", "left_anti"
    )
    bars.replace(unaffected.unionByName(new_bars, allowMissingColumns=True), partitions)


def get_high_water_marks(
    tickers: DataFrame, bars: Table, latest_dates: Table, label: str
) -> DataFrame:
    """Return each listed ticker's latest bar dates before the write `label`. Reads only bars not yet summarized."""
    latest_dates.catch_up(bars, increments.reach, increments.joint_reach, before=label)
    return checkpoint(tickers.join(latest_dates.read(), "ticker", "left"))


def append_daily_bars(
    tickers: DataFrame,
    feed: DataFrame,
    history: DataFrame,
    bars: Table,
    report: str,
    run_time: datetime,
    latest_dates: Table | None = None,
) -> DataFrame:
    """Append each listed ticker's finalized bars past its high-water mark, or its full history if it has no bars.

    Publishes and returns each ticker's load status. A rerun with the same `run_time` reports the same bars. With
    `latest_dates`, which can be shared with `run_morning`, only the first run scans the stored history.
    """
    label = run_label("daily", run_time)
    if latest_dates:
        high_water_marks = get_high_water_marks(tickers, bars, latest_dates, label)
    else:
        high_water_marks = increments.latest_dates(tickers, bars.read(before=label))
    appended = bars.append(
        with_audit_timestamps(
            increments.due_bars(high_water_marks, feed, history, run_time.date()),
            run_time,
        ),
        label,
    )
    return publish(increments.increment_status(high_water_marks, appended), report)


def backfill_late_bars(
    tickers: DataFrame,
    feed: DataFrame,
    bars: Table,
    report: str,
    run_time: datetime,
    lookback_days: int = 30,
) -> DataFrame:
    """Run the daily load with a lookback for late-arriving bars. Returns the inserted bars with a `late` flag.

    The report holds each ticker's earliest inserted date, from which `refresh_features` must recompute. A rerun
    with the same `run_time` reports the same bars, so an interrupted run cannot cause a missed refresh.
    """
    label = run_label("backfill", run_time)
    high_water_marks = increments.latest_dates(tickers, bars.read(before=label))
    stored = bars.read(
        bars.layout.in_periods(bars.layout.periods_of(filter_keyed_downloads(feed)))
    )
    missing = increments.backfill_bars(
        high_water_marks, feed, stored, run_time.date(), lookback_days
    )
    inserted = bars.append(with_audit_timestamps(missing, run_time), label)
    publish(inserted.groupBy("ticker").agg(F.min("date").alias("date")), report)
    return (
        inserted.join(high_water_marks, "ticker")
        .withColumn("late", F.col("date") < F.col("latest_date"))
        .drop("latest_date")
    )


def insert_bars(downloads: DataFrame, bars: Table, run_time: datetime) -> DataFrame:
    """Insert the earliest record of each bar that is not yet stored, and return the inserted rows."""
    return bars.insert_missing(
        with_audit_timestamps(
            get_earliest_records(filter_keyed_downloads(downloads)), run_time
        )
    )


def upsert_bars(feed: DataFrame, bars: Table, run_time: datetime) -> None:
    """Upsert the latest record of each finalized bar, rewriting only the partitions whose data changes."""
    updates = checkpoint(
        get_latest_records(
            filter_keyed_downloads(feed).filter(F.col("date") < run_time.date())
        )
    )
    stored = bars.read(bars.layout.in_parts(bars.layout.parts_of(updates)))
    bars.merge(
        checkpoint(real_changes(stored, updates)),
        partial(merge_revisions, run_time=run_time),
    )


def check_quality(downloads: DataFrame, report: str, quarantine: str) -> DataFrame:
    """Publish violation counts per ticker and quality rule, and quarantine the invalid rows."""
    publish(quality.find_invalid_rows(downloads), quarantine)
    return publish(quality.count_rule_violations(downloads), report)


def load_clean_bars(
    downloads: DataFrame,
    bars: Table,
    rejects: Table,
    run_time: datetime,
    positive_prices: bool = False,
) -> None:
    """Store the earliest valid record of each bar, and quarantine all other records with a rejection reason.

    With `positive_prices`, zero and negative prices are also rejected.
    """
    rules = quality.row_rules() | (quality.sign_rules() if positive_prices else {})
    validated = downloads.withColumn("reason", first_label(rules))
    valid_bars = get_earliest_records(
        filter_keyed_downloads(validated.filter(F.col("reason").isNull()))
    )
    periods = bars.layout.periods_of(valid_bars)
    bars.insert_missing(with_audit_timestamps(valid_bars, run_time), periods)

    # Each download type has its own arrival_id sequence, so the ID alone does not identify the source record.
    stored_keys = bars.read(bars.layout.in_periods(periods)).select(
        F.struct("arrival_id", "ticker", "date").alias("origin")
    )
    source_key = F.struct(
        "arrival_id",
        normalize_symbol("ticker").alias("ticker"),
        F.to_date("ts").alias("date"),
    )
    rejected_rows = (
        validated.distinct()
        .withColumn("origin", source_key)
        .join(stored_keys, "origin", "left_anti")
    )
    rejects.insert_missing(rejected_rows.fillna(quality.DUPLICATE_KEY, "reason"))


def repair_bars(
    downloads: DataFrame, bars: Table, report: str, run_time: datetime
) -> DataFrame:
    """Replace stored bars that violate a quality rule with a valid download for the same date and price basis.

    Load jobs keep a bar's earliest record even if it is invalid. Publishes and returns all violations with the action
    taken; use `reload_tickers` if the history was restated. A rerun with the same `run_time` gives the same report.
    """
    label = run_label("repair", run_time)
    repair_plan = publish(
        quality.plan_repairs(bars.read(before=label), downloads), report
    )
    bars.merge(
        repair_plan.dropna(subset="arrival_id"),
        partial(merge_revisions, run_time=run_time),
        label,
    )
    return repair_plan
