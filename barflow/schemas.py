"""Explicit schemas for all job inputs. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
DOUBLE_ARRAY = ArrayType(DOUBLE)
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


BAR_KEY = ["ticker", "date"]
PRICES = ["open", "high", "low", "close"]
BAR_VALUES = [*PRICES, "volume"]

_OHLCV_FIELDS = dict(open=DOUBLE, high=DOUBLE, low=DOUBLE, close=DOUBLE, volume=LONG)

WATCHLIST = struct(idx=LONG, ticker=STRING)
TICKER_FILES = struct(file_id=LONG, body=STRING)
CSV_FILES = struct(file_id=LONG, file_name=STRING, content=STRING)
HOLIDAYS = struct(closed_on=DATE, reason=STRING)

DOWNLOADS = struct(
    arrival_id=LONG,
    ticker=STRING,
    ts=TIMESTAMP_NTZ,
    **_OHLCV_FIELDS,
    fetched_at=TIMESTAMP_NTZ
)
ADJUSTED_DOWNLOADS = struct(DOWNLOADS, adj_close=DOUBLE)
TRADES = struct(
    tick_id=LONG, ticker=STRING, ts=TIMESTAMP_NTZ, price=DOUBLE, shares=LONG
)
RECEIVED_TRADES = struct(TRADES, received_at=TIMESTAMP_NTZ)

OHLCV_BARS = struct(ticker=STRING, date=DATE, **_OHLCV_FIELDS)
BARS = struct(OHLCV_BARS, created_at=TIMESTAMP_NTZ, last_modified_at=TIMESTAMP_NTZ)
HOURLY_BARS = struct(
    ticker=STRING, hour_start=TIMESTAMP_NTZ, **_OHLCV_FIELDS, n_ticks=LONG
)

FEATURE_INPUT = struct(ticker=STRING, date=DATE, close=DOUBLE, volume=LONG)
INDICATORS = struct(
    EMA_10=DOUBLE,
    EMA_12=DOUBLE,
    EMA_26=DOUBLE,
    MACD=DOUBLE,
    SMA_20=DOUBLE,
    STD_20=DOUBLE,
    Upper_Band=DOUBLE,
    Lower_Band=DOUBLE,
    Prev_Volume=LONG,
    Volume_Change_Perc=DOUBLE,
)
FEATURES = struct(FEATURE_INPUT, INDICATORS)
TRAINING_FRAME = struct(OHLCV_BARS, INDICATORS)
CHANGES = struct(ticker=STRING, date=DATE)
LATEST_DATES = struct(ticker=STRING, latest_date=DATE, latest_usable=DATE)

PARAMS = struct(units=INT, dropout=DOUBLE, learning_rate=DOUBLE)
MODEL_VERSIONS = struct(
    model_id=LONG,
    ticker=STRING,
    family=STRING,
    trained_at=TIMESTAMP_NTZ,
    deployed_at=TIMESTAMP_NTZ,
    params=PARAMS,
    intercept=DOUBLE,
    weights=DOUBLE_ARRAY,
)
FORECASTS = struct(
    forecast_id=LONG,
    ticker=STRING,
    model_id=LONG,
    as_of=DATE,
    made_at=TIMESTAMP_NTZ,
    predicted=DOUBLE_ARRAY,
)
TUNING_TRIALS = struct(
    trial_id=LONG,
    ticker=STRING,
    family=STRING,
    params=PARAMS,
    status=STRING,
    started_at=TIMESTAMP_NTZ,
    val_loss=DOUBLE_ARRAY,
    metric=STRING,
)
NETWORK_REQUESTS = struct(model_id=LONG, ticker=STRING, family=STRING, params=PARAMS)
NETWORKS = struct(
    NETWORK_REQUESTS,
    n_train=LONG,
    n_test=LONG,
    val_loss=DOUBLE_ARRAY,
    test_rmse=DOUBLE,
    naive_rmse=DOUBLE,
    typical_move=DOUBLE,
    weights=ArrayType(FloatType()),
)
MODEL_CHOICES = struct(
    ticker=STRING,
    model_id=LONG,
    family=STRING,
    rmse=DOUBLE,
    n_pairs=LONG,
    n_candidates=LONG,
)
RETRAININGS = struct(
    run_time=TIMESTAMP_NTZ,
    ticker=STRING,
    decision=STRING,
    reason=STRING,
    n_train=LONG,
    intercept=DOUBLE,
    slopes=DOUBLE_ARRAY,
    train_rmse=DOUBLE,
)

STEP_OUTCOMES = struct(
    run_id=LONG, step=STRING, ticker=STRING, status=STRING, n_rows=LONG
)
RUN_EVENTS = struct(
    struct(event_id=LONG), STEP_OUTCOMES, logged_at=TIMESTAMP_NTZ, message=STRING
)
