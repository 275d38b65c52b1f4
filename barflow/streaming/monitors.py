"""Streaming monitors for feed data quality and the accuracy of served forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barflow import schemas
from barflow.functions.trading_days import TradingCalendar
from barflow.models.scoring import dated_predictions
from barflow.operators import quality
from barflow.operators.series import filter_finite_closes
from barflow.operators.skew import salted_join
from barflow.schemas import DATE, DOUBLE, INT, LONG, STRING
from barflow.session import checkpoint
from barflow.sources.partitioning import TableLayout
from barflow.sources.tables import Table
from barflow.streaming.running import for_each_batch

_COUNTS = [
    "n_rows",
    "n_missing_key",
    "n_missing_value",
    "n_implausible",
    "n_valid",
    "n_unfinished",
    "n_late",
]
_PREDICTION_KEY = ["forecast_id", "horizon"]
_PREDICTIONS = schemas.struct(
    forecast_id=LONG,
    horizon=INT,
    ticker=STRING,
    model_id=LONG,
    target_date=DATE,
    prediction=DOUBLE,
)

VERDICTS = TableLayout(
    schemas.struct(arrival_id=LONG, fetch_date=DATE, fault=STRING, age_days=INT),
    ["arrival_id"],
    "fetch_date",
    "day",
)
DAILY_QUALITY = TableLayout(
    schemas.struct(fetch_date=DATE, **dict.fromkeys(_COUNTS, LONG)), ["fetch_date"]
)
SEEN_CLOSES = TableLayout(
    schemas.struct(ticker=STRING, target_date=DATE, actual=DOUBLE),
    ["ticker", "target_date"],
    "target_date",
)
OPEN_PREDICTIONS = TableLayout(
    _PREDICTIONS, _PREDICTION_KEY, "target_date", "day", partitioned=True
)
FORECAST_ERRORS = TableLayout(
    schemas.struct(_PREDICTIONS, actual=DOUBLE, error=DOUBLE),
    _PREDICTION_KEY,
    "target_date",
    "month",
)


def monitor_quality(
    feed: DataFrame, verdicts: Table, rejects: Table, daily_quality: Table
) -> DataStreamWriter:
    """Quarantine invalid records and maintain counts per fetch date. `verdicts` prevents double counting."""

    def merge_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(updates_df)
            .groupBy("fetch_date")
            .agg(*[F.sum(c).alias(c) for c in _COUNTS])
        )

    def process_batch(batch_df: DataFrame) -> None:
        verdicts.insert_missing(quality.verdicts(batch_df))
        rejects.insert_missing(
            batch_df.withColumn("reason", quality.first_failed_rule())
            .dropna(subset="reason")
            .distinct()
        )
        daily_quality.catch_up(verdicts, quality.daily_quality, merge_counts)

    return for_each_batch(feed, process_batch)


def monitor_forecasts(
    forecasts: DataFrame,
    bars: DataFrame,
    calendar: TradingCalendar,
    seen_closes: Table,
    open_predictions: Table,
    forecast_errors: Table,
) -> DataStreamWriter:
    """Append the forecast error once a prediction and its actual close have arrived, regardless of order or delay.

    Each micro-batch reads and rewrites open predictions only for the dates for which it has a prediction or a close.
    """

    def process_batch(batch_df: DataFrame) -> None:
        closes_df = (
            filter_finite_closes(batch_df)
            .select("ticker", "date", "close")
            .toDF(*SEEN_CLOSES.schema.names)
        )
        seen_closes.insert_missing(closes_df.dropDuplicates(SEEN_CLOSES.key))

        predictions_df = dated_predictions(batch_df, calendar)
        batch_dates = OPEN_PREDICTIONS.periods_of(
            predictions_df.select("target_date").union(closes_df.select("target_date"))
        )
        existing_df = open_predictions.read(OPEN_PREDICTIONS.in_periods(batch_dates))
        pending_df = checkpoint(predictions_df.unionByName(existing_df).distinct())
        pending_dates = OPEN_PREDICTIONS.periods_of(pending_df)
        if not pending_dates:
            return
        actuals_df = seen_closes.read().filter(F.col("target_date").isin(pending_dates))
        joined_df = checkpoint(
            salted_join(pending_df, actuals_df, SEEN_CLOSES.key, "left", "forecast_id")
        )
        matched_df = joined_df.dropna(subset="actual").withColumn(
            "error", F.col("prediction") - F.col("actual")
        )
        # Write errors first so that matched predictions stay open if the job fails between the two writes.
        forecast_errors.insert_missing(matched_df, pending_dates)
        open_predictions.replace(
            joined_df.filter(F.col("actual").isNull()),
            OPEN_PREDICTIONS.parts_of(pending_df),
        )

    combined_df = forecasts.unionByName(
        bars.select("ticker", "date", "close"), allowMissingColumns=True
    )
    return for_each_batch(combined_df, process_batch)
