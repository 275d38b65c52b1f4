"""Daily jobs for bars and features stored in a SQL database."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow import schemas
from barflow.functions.symbols import BAR_TABLE_SUFFIX
from barflow.models import scoring
from barflow.models.registry import MODEL_KEY
from barflow.operators import increments
from barflow.operators.downloads import (
    get_earliest_records,
    filter_keyed_downloads,
    get_latest_records,
    get_latest_downloads,
    filter_by_tickers,
    with_audit_timestamps,
)
from barflow.operators.features import missing_features
from barflow.operators.revisions import merge_revisions, real_changes
from barflow.plans.datasets import assemble_training_frame
from barflow.session import checkpoint
from barflow.sources.database import DAILY_KEY, ChangeSet, Database
from barflow.sources.model_store import ModelStore
from barflow.sources.reports import publish
from barflow.sources.tables import Table


def import_ticker_tables(database: Database, bars: Table) -> DataFrame:
    """Migrate bars from per-ticker `<ticker>_daily_stock_data` SQL tables and return the inserted rows.

    Audit timestamps are preserved, and existing bars are left unchanged.
    """
    return bars.insert_missing(
        checkpoint(database.read_ticker_tables(BAR_TABLE_SUFFIX, schemas.BARS))
    )


def create_database_bars(
    bars: DataFrame, database: Database, bar_table: str, reset: bool = False
) -> None:
    """Copy bars and their audit timestamps into a SQL table. Existing rows are kept unless `reset` drops it first."""
    if reset:
        database.drop_if_present(bar_table)
    _insert_missing(bars.to(schemas.BARS), database, bar_table)


def _read_bars_for_dates(
    bars: DataFrame, database: Database, bar_table: str
) -> DataFrame:
    """Read stored bars for the dates in `bars`. The date list is bounded by the calendar and pushed down to SQL."""
    dates = [bar_date for (bar_date,) in bars.select("date").distinct().collect()]
    return database.read(bar_table, schemas.BARS, dates)


def _insert_missing(bars: DataFrame, database: Database, bar_table: str) -> None:
    database.create_if_absent(bar_table, schemas.BARS)
    database.append_missing(
        bar_table,
        lambda: bars.join(
            _read_bars_for_dates(bars, database, bar_table),
            schemas.BAR_KEY,
            "left_anti",
        ),
    )


def reload_database_tickers(
    tickers: DataFrame,
    history: DataFrame,
    database: Database,
    bar_table: str,
    run_time: datetime,
) -> None:
    """Replace only the listed tickers' rows in a SQL table with their latest download, in a single transaction."""
    new_bars = with_audit_timestamps(
        filter_by_tickers(
            get_latest_downloads(filter_keyed_downloads(history)), tickers
        ),
        run_time,
    )
    database.create_if_absent(bar_table, schemas.BARS)
    database.apply(
        ChangeSet(
            bar_table, new_bars.to(schemas.BARS), schemas.BAR_KEY, replacing=["ticker"]
        )
    )


def fill_database_gaps(
    tickers: DataFrame,
    downloads: DataFrame,
    database: Database,
    bar_table: str,
    run_time: datetime,
) -> None:
    """Backfill the listed tickers' missing finalized bars, of any age, into a SQL table. Existing rows are kept."""
    finalized = get_earliest_records(
        filter_keyed_downloads(downloads).filter(F.col("date") < run_time.date())
    )
    _insert_missing(
        checkpoint(
            with_audit_timestamps(filter_by_tickers(finalized, tickers), run_time).to(
                schemas.BARS
            )
        ),
        database,
        bar_table,
    )


def upsert_database_bars(
    feed: DataFrame, database: Database, bar_table: str, run_time: datetime
) -> None:
    """Upsert each finalized bar's latest record into a SQL table. Only changes are written and timestamped."""
    database.create_if_absent(bar_table, schemas.BARS)
    updates = checkpoint(
        database.storable(
            get_latest_records(
                filter_keyed_downloads(feed).filter(F.col("date") < run_time.date())
            )
        )
    )
    stored = checkpoint(_read_bars_for_dates(updates, database, bar_table))
    changes = real_changes(stored, updates)
    merged = merge_revisions(
        stored.join(changes, schemas.BAR_KEY, "left_semi"), changes, run_time
    )
    database.apply(ChangeSet(bar_table, merged, DAILY_KEY))


def store_database_models(
    registry: DataFrame,
    forecasts: DataFrame,
    bars: DataFrame,
    database: Database,
    model_table: str,
    weight_table: str,
) -> None:
    """Save each model's hyperparameters, weights, deployment status and forecast score to a SQL database."""
    scores = scoring.score_models(scoring.forecast_pairs(forecasts, bars))
    ModelStore(database, model_table, weight_table).put(
        registry.join(scores, MODEL_KEY, "left")
    )


def append_database_bars(
    tickers: DataFrame,
    feed: DataFrame,
    history: DataFrame,
    database: Database,
    bar_table: str,
    report: str,
    run_time: datetime,
) -> DataFrame:
    """Run the daily incremental load into a SQL table. The first run creates it and loads the full history.

    Publishes and returns the load status of each listed ticker.
    """

    def read_high_water_marks() -> DataFrame:
        return increments.latest_dates(tickers, database.read_latest_dates(bar_table))

    def get_new_bars(high_water_marks: DataFrame) -> DataFrame:
        return with_audit_timestamps(
            increments.due_bars(high_water_marks, feed, history, run_time.date()),
            run_time,
        ).to(schemas.BARS)

    database.create_if_absent(bar_table, schemas.BARS)
    initial_marks = read_high_water_marks()
    database.append_missing(bar_table, lambda: get_new_bars(read_high_water_marks()))
    return publish(
        increments.increment_status(initial_marks, get_new_bars(initial_marks)), report
    )


def update_database_features(
    database: Database, bar_table: str, feature_table: str, before: date | None = None
) -> None:
    """Append missing feature rows to a SQL table, optionally only for bars dated earlier than `before`."""
    bars = database.read(bar_table, schemas.FEATURE_INPUT)
    if before:
        bars = bars.filter(F.col("date") < before)
    database.create_if_absent(feature_table, schemas.FEATURES)
    database.append_missing(
        feature_table,
        lambda: missing_features(bars, database.read(feature_table, schemas.FEATURES)),
    )


def assemble_database_frame(
    tickers: DataFrame,
    database: Database,
    bar_table: str,
    feature_table: str,
    target: str,
    report: str,
) -> DataFrame:
    """Publish the training frame from a SQL database's bars and features, and report the tickers without rows."""
    bars = database.read(bar_table, schemas.OHLCV_BARS)
    features = database.read(feature_table, schemas.FEATURES)
    return assemble_training_frame(tickers, bars, features, target, report)
