"""Keys and partition layouts of the tables shared across jobs."""

from barflow import schemas
from barflow.sources.partitioning import TableLayout

# Updating a ticker rewrites only one bucket per affected month. Existing tables depend on this value.
TICKER_BUCKETS = 1024

# One table holds all tickers. It is partitioned by year, as partitioning by ticker would create millions of small files.
# `arrival_id` identifies a row's source download, if known.
BARS = TableLayout(
    schemas.struct(schemas.BARS, arrival_id=schemas.LONG),
    schemas.BAR_KEY,
    time="date",
    partitioned=True,
    buckets=TICKER_BUCKETS,
)

# The window output is already sorted by ticker, which matches the read pattern, so features are not repartitioned.
FEATURES = TableLayout(
    schemas.FEATURES, schemas.BAR_KEY, time="date", buckets=TICKER_BUCKETS
)

# State for incremental daily runs: each ticker's most recent feature rows and latest bar dates.
TAILS = TableLayout(schemas.FEATURES, schemas.BAR_KEY, buckets=TICKER_BUCKETS)
LATEST_DATES = TableLayout(schemas.LATEST_DATES, ["ticker"], buckets=TICKER_BUCKETS)

TRAINING_FRAME = TableLayout(schemas.TRAINING_FRAME, schemas.BAR_KEY)
UNUSABLE_BARS = TableLayout(schemas.BARS, schemas.BAR_KEY)
REJECTS = TableLayout(
    schemas.struct(schemas.DOWNLOADS, reason=schemas.STRING), ["arrival_id"]
)
RUN_LOG = TableLayout(schemas.RUN_EVENTS, ["event_id"])
REGISTRY = TableLayout(schemas.MODEL_VERSIONS, ["model_id"])
TUNING_TRIALS = TableLayout(schemas.TUNING_TRIALS, ["trial_id"])
NETWORKS = TableLayout(schemas.NETWORKS, ["model_id"])
MODEL_CHOICES = TableLayout(schemas.MODEL_CHOICES, ["ticker"])
RETRAININGS = TableLayout(schemas.RETRAININGS, ["run_time", "ticker"])

CHANGES = TableLayout(schemas.CHANGES)
WATCHLIST = TableLayout(schemas.WATCHLIST)
TICKER_FILES = TableLayout(schemas.TICKER_FILES)
CSV_FILES = TableLayout(schemas.CSV_FILES)
HOLIDAYS = TableLayout(schemas.HOLIDAYS)
DOWNLOADS = TableLayout(schemas.DOWNLOADS)
QUOTES = TableLayout(schemas.ADJUSTED_DOWNLOADS)
ADJUSTED_BARS = TableLayout(
    schemas.struct(schemas.BARS, adj_close=schemas.DOUBLE, factor=schemas.DOUBLE)
)
TRADES = TableLayout(schemas.RECEIVED_TRADES)
FORECASTS = TableLayout(schemas.FORECASTS)
