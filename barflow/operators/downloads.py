"""Clean and deduplicate raw downloads into bars.

A ticker, or a single ticker and date, may be downloaded any number of times. Deduplication therefore uses
aggregation, which combines on the map side, instead of ranking a key's rows in one task. Rows that share an
`arrival_id` are exact duplicates, so each column can be aggregated independently, which keeps the aggregation
hash-based.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.symbols import normalize_symbol
from barflow.functions.times import timestamp_ntz_literal
from barflow.operators.series import DAILY
from barflow.operators.skew import fits_broadcast, salted_join
from barflow.schemas import BAR_KEY, BAR_VALUES


def has_key() -> Column:
    """Check whether a download has a non-blank ticker and a timestamp."""
    return (
        F.col("ticker").isNotNull() & (F.trim("ticker") != "") & F.col("ts").isNotNull()
    )


def with_bar_key(downloads: DataFrame) -> DataFrame:
    """Normalize the ticker and derive `date` from `ts`. Either may be null."""
    return downloads.withColumns(
        {"ticker": normalize_symbol("ticker"), "date": F.to_date("ts")}
    )


def filter_keyed_downloads(downloads: DataFrame) -> DataFrame:
    """Return the downloads that have a ticker and a date."""
    return with_bar_key(downloads.filter(has_key()))


def get_missing_key_downloads(downloads: DataFrame) -> DataFrame:
    """Return distinct downloads missing a ticker or timestamp, tagged with a quarantine reason."""
    return (
        downloads.filter(~has_key())
        .distinct()
        .withColumn("reason", F.lit("missing_key"))
    )


def is_finished() -> Column:
    """Check whether the bar was fetched after its day ended."""
    return F.to_date("fetched_at") > F.col("date")


def get_earliest_records(arrivals: DataFrame) -> DataFrame:
    """Return the values and ID of the earliest arrival per ticker and date."""
    value_aggs = [F.min_by(name, "arrival_id").alias(name) for name in BAR_VALUES]
    return arrivals.groupBy(BAR_KEY).agg(
        *value_aggs, F.min("arrival_id").alias("arrival_id")
    )


def get_latest_records(arrivals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the values and ID of the latest arrival per ticker and date, plus any `extra_aggs`."""
    value_aggs = [F.max_by(name, "arrival_id").alias(name) for name in BAR_VALUES]
    return arrivals.groupBy(BAR_KEY).agg(
        *value_aggs, F.max("arrival_id").alias("arrival_id"), *extra_aggs
    )


def get_latest_downloads(arrivals: DataFrame) -> DataFrame:
    """Return the bars from each ticker's most recent download."""
    return (
        arrivals.groupBy(BAR_KEY)
        # Invert the ID so that max() breaks ties on `fetched_at` in favor of the earliest arrival.
        .agg(
            F.max(
                F.struct("fetched_at", F.bitwise_not("arrival_id"), *BAR_VALUES)
            ).alias("bar")
        )
        .withColumn("_newest", F.max("bar.fetched_at").over(DAILY.whole))
        .filter(F.col("bar.fetched_at") == F.col("_newest"))
        .select(*BAR_KEY, *[f"bar.{name}" for name in BAR_VALUES])
    )


def filter_by_tickers(bars: DataFrame, tickers: DataFrame | None) -> DataFrame:
    """Filter to `tickers`, or return all rows if it is None. Expects one row per ticker and date."""
    return bars if tickers is None else bars.join(tickers, "ticker", "left_semi")


def get_downloads_between(
    downloads: DataFrame, tickers: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the distinct arrivals for `tickers` from `start` (inclusive) to `end` (exclusive)."""
    in_range_df = downloads.filter((F.col("ts") >= start) & (F.col("ts") < end))
    arrivals = (
        filter_keyed_downloads(in_range_df)
        .select("arrival_id", *BAR_KEY, *BAR_VALUES)
        .distinct()
    )
    if fits_broadcast(tickers):
        return filter_by_tickers(arrivals, F.broadcast(tickers)).select(
            arrivals.columns
        )
    return salted_join(
        arrivals, tickers, ["ticker"], "left_semi", spread_by="arrival_id"
    ).select(arrivals.columns)


def with_audit_timestamps(bars: DataFrame, run_time: datetime) -> DataFrame:
    """Set `created_at` and `last_modified_at` to the run time."""
    return bars.withColumns(
        {
            "created_at": timestamp_ntz_literal(run_time),
            "last_modified_at": timestamp_ntz_literal(run_time),
        }
    )
