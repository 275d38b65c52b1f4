"""Input tables, reference dates and output locations for the queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from barflow import schemas
from barflow.functions.trading_days import TradingCalendar
from barflow.plans.database import create_database_bars
from barflow.session import make_scratch_path
from barflow.sources.database import Database
from barflow.sources.partitioning import TableLayout
from barflow.sources.tables import Table
from barflow.sources.ticker_lists import get_distinct_tickers
from barflow.streaming.replay import StreamReplay

# Fixed timestamps for the query run and the initial build of the feature table.
RUN_TIME = datetime(2024, 7, 1, 12)
FIRST_FEATURE_RUN = datetime(2024, 6, 1)

# Start date of the current period for bars and logged forecasts, respectively.
SPLIT_DATE = date(2024, 1, 1)
REVIEW_DATE = date(2024, 5, 15)

TABLES = {
    "watchlist": schemas.WATCHLIST,
    "ticker_files": schemas.TICKER_FILES,
    "history_bars": schemas.DOWNLOADS,
    "feed_bars": schemas.DOWNLOADS,
    "stored_bars": schemas.BARS,
    "csv_exports": schemas.CSV_FILES,
    "trade_ticks": schemas.RECEIVED_TRADES,
    "model_versions": schemas.MODEL_VERSIONS,
    "forecasts": schemas.FORECASTS,
    "tuning_trials": schemas.TUNING_TRIALS,
    "run_events": schemas.RUN_EVENTS,
    "market_holidays": schemas.HOLIDAYS,
}


class QueryWorkspace:
    """Provides a query with its inputs (`<input_dir>/<name>.parquet`) and a new scratch directory for its outputs."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.folder = input_dir

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.schema(schema or TABLES[name]).parquet(self._input(name))

    def _input(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def bars(self) -> DataFrame:
        return self.read("stored_bars")

    @cached_property
    def tickers(self) -> DataFrame:
        return get_distinct_tickers(self.read("watchlist"))

    @cached_property
    def calendar(self) -> TradingCalendar:
        return TradingCalendar.from_table(self.read("market_holidays"))

    @cached_property
    def _outputs(self) -> str:
        return make_scratch_path(self.spark, "query")

    def path(self, name: str) -> str:
        return f"{self._outputs}/{name}"

    def table(self, name: str, layout: TableLayout) -> Table:
        return Table(self.spark, self.path(name), layout)

    def copy(self, name: str, layout: TableLayout) -> Table:
        """Return a writable copy of an input table, for jobs that modify it."""
        table = self.table(name, layout)
        if not table.exists():
            table.start_from(self._input(name))
        return table

    @cached_property
    def database(self) -> Database:
        """The database configured by `spark.barflow.database.url`.

        Defaults to an embedded in-memory Derby database, which remote executors cannot access.
        """
        url = self.spark.conf.get("spark.barflow.database.url", None)
        return (
            Database(self.spark, url)
            if url
            else Database.embedded(self.spark, "barflow")
        )

    @contextmanager
    def database_bars(self) -> Iterator[str]:
        """Copy the stored bars to a temporary database table, yield its name and drop it on exit."""
        with self.database.scratch_table("bars") as table:
            create_database_bars(self.bars, self.database, table, reset=True)
            yield table

    @cached_property
    def replay(self) -> StreamReplay:
        return StreamReplay(self.spark, self.path("replay"))

    def stream(self, name: str, order_by: Column | str) -> DataFrame:
        """Return an input table as a streaming DataFrame, which `replay` feeds in `order_by` order."""
        return self.replay.stream(name, self.read(name), order_by)
