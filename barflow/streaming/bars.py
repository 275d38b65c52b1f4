"""Stream downloads into the bar, live bar, feature and prediction input tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from barflow import schemas
from barflow.operators.downloads import (
    get_earliest_records,
    is_finished,
    filter_keyed_downloads,
    get_missing_key_downloads,
    get_latest_records,
    filter_by_tickers,
)
from barflow.operators.series import (
    DAILY,
    Series,
    filter_finite_closes,
    collect_sorted_by_date,
)
from barflow.operators.training_data import INPUT_DAYS
from barflow.plans.features import extend_features
from barflow.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE_ARRAY,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
)
from barflow.sources.layouts import TICKER_BUCKETS
from barflow.sources.partitioning import TableLayout
from barflow.sources.tables import Table
from barflow.streaming.running import for_each_batch

LIVE_BARS = TableLayout(
    schemas.struct(
        schemas.OHLCV_BARS,
        arrival_id=LONG,
        first_fetched_at=TIMESTAMP_NTZ,
        last_fetched_at=TIMESTAMP_NTZ,
    ),
    schemas.BAR_KEY,
    time="date",
    grain="month",
    partitioned=True,
    buckets=TICKER_BUCKETS,
)

SERVED_CLOSES = schemas.struct(
    ticker=STRING,
    first_date=DATE,
    last_date=DATE,
    n_bars=INT,
    closes=DOUBLE_ARRAY,
    ready=BOOLEAN,
)
LATEST_CLOSES = TableLayout(
    schemas.struct(SERVED_CLOSES, dates=ArrayType(DATE), arrival_ids=ArrayType(LONG)),
    ["ticker"],
    partitioned=True,
    buckets=TICKER_BUCKETS,
)

_ARRIVAL_SERIES = Series(("ticker",), ("arrival_id",))


def ingest_bars(feed: DataFrame, bars: Table, rejects: Table) -> DataStreamWriter:
    """Insert completed bars, including late ones, without overwriting any. Quarantine rows with a missing key."""

    def process_batch(batch_df: DataFrame) -> None:
        completed_df = get_earliest_records(
            filter_keyed_downloads(batch_df).filter(is_finished())
        )
        now = F.localtimestamp()
        bars.insert_missing(
            completed_df.withColumns({"created_at": now, "last_modified_at": now})
        )
        rejects.insert_missing(get_missing_key_downloads(batch_df))

    return for_each_batch(feed, process_batch)


def keep_live_bars(feed: DataFrame, live_bars: Table) -> DataStreamWriter:
    """Upsert the latest version of each bar, even if revisions arrive out of order."""

    def upsert_bars(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return get_latest_records(
            existing_df.unionByName(updates_df.select(existing_df.columns)),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )

    def process_batch(batch_df: DataFrame) -> None:
        fetch_time_cols = {
            "first_fetched_at": F.col("fetched_at"),
            "last_fetched_at": F.col("fetched_at"),
        }
        live_bars.merge(
            filter_keyed_downloads(batch_df).withColumns(fetch_time_cols), upsert_bars
        )

    return for_each_batch(feed, process_batch)


def keep_features(feed: DataFrame, features: Table, tails: Table) -> DataStreamWriter:
    """Append features for each completed bar dated later than all those previously received for its ticker."""

    def process_batch(batch_df: DataFrame) -> None:
        # Only the first arrival per date is eligible, so deduplicating limits even a hot ticker to one row per day.
        deduped_df = get_earliest_records(
            filter_keyed_downloads(filter_finite_closes(batch_df)).filter(is_finished())
        )
        is_in_order = F.coalesce(
            F.col("date") > F.max("date").over(_ARRIVAL_SERIES.earlier), F.lit(True)
        )
        extend_features(
            deduped_df.withColumn("advances", is_in_order).filter("advances"),
            features,
            tails,
        )

    return for_each_batch(feed, process_batch)


def keep_latest_closes(downloads: DataFrame, latest_closes: Table) -> DataStreamWriter:
    """Maintain one row per ticker with the closes needed for prediction. Late bars are merged in date order."""

    def upsert_closes(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        tickers_df = updates_df.select("ticker").distinct()
        history_df = filter_by_tickers(existing_df, tickers_df).select(
            "ticker", F.inline(F.arrays_zip("dates", "arrival_ids", "closes"))
        )
        return _aggregate_latest_closes(updates_df.union(history_df)).unionByName(
            existing_df.join(tickers_df, "ticker", "left_anti")
        )

    def process_batch(batch_df: DataFrame) -> None:
        updates_df = filter_keyed_downloads(filter_finite_closes(batch_df)).select(
            "ticker", "date", "arrival_id", "close"
        )
        latest_closes.merge(updates_df, upsert_closes)

    return for_each_batch(downloads, process_batch)


def _aggregate_latest_closes(closes_df: DataFrame) -> DataFrame:
    """Aggregate (ticker, date, arrival_id, close) into `LATEST_CLOSES` rows, using the latest arrival for each bar."""
    deduped_df = closes_df.groupBy(schemas.BAR_KEY).agg(
        F.max("arrival_id").alias("arrival_id"),
        F.max_by("close", "arrival_id").alias("close"),
    )
    sorted_bars = collect_sorted_by_date("arrival_id", "close")
    return (
        DAILY.latest(deduped_df, INPUT_DAYS)
        .groupBy("ticker")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("n_bars"),
            sorted_bars["close"].alias("closes"),
            (F.count("*") == INPUT_DAYS).alias("ready"),
            sorted_bars["date"].alias("dates"),
            sorted_bars["arrival_id"].alias("arrival_ids"),
        )
    )
