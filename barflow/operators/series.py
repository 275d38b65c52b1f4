"""Time series defined by partition keys and ordering columns, with window and return helpers."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barflow.functions.numbers import clip, is_finite, is_positive, relative_change

# Daily returns used by models are clipped to this limit, so a bad print or an unadjusted split cannot dominate a fit.
RETURN_LIMIT = 0.2


@dataclass(frozen=True)
class Series:
    """A time series partitioned by `keys` and sorted by `order`, which must be unique within each partition."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    @property
    def ordered(self) -> WindowSpec:
        return self.whole.orderBy(*self.order)

    @property
    def so_far(self) -> WindowSpec:
        """Window over the current row and all preceding rows."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, 0)

    @property
    def earlier(self) -> WindowSpec:
        """Window over all preceding rows, excluding the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def later(self) -> WindowSpec:
        """Window over all following rows, newest first because Spark only aggregates expanding frames incrementally."""
        return self.whole.orderBy(*[F.desc(name) for name in self.order]).rowsBetween(
            Window.unboundedPreceding, -1
        )

    def trailing(self, length: int) -> WindowSpec:
        """Return a window over the current row and up to `length` - 1 preceding rows."""
        return self.ordered.rowsBetween(1 - length, 0)

    def position(self) -> Column:
        """Return the one-based row number within the series."""
        return F.row_number().over(self.ordered)

    def recency(self) -> Column:
        """Return the descending dense rank, with 1 for the latest row. Duplicates share a rank."""
        return F.dense_rank().over(
            self.whole.orderBy(*[F.desc(name) for name in self.order])
        )

    def previous(
        self, column: Column | str, offset: int = 1, default: float | None = None
    ) -> Column:
        return F.lag(column, offset, default).over(self.ordered)

    def following(self, column: Column | str, offset: int = 1) -> Column:
        return F.lead(column, offset).over(self.ordered)

    def split_by(self, *keys: str) -> "Series":
        return Series((*self.keys, *keys), self.order)

    def latest(self, rows: DataFrame, count: int) -> DataFrame:
        """Return the latest `count` rows per series (`recency` 1 is newest). Spark applies the limit before the shuffle."""
        return rows.withColumn("recency", self.recency()).filter(
            F.col("recency") <= count
        )


# A ticker has at most one bar per day or hour, so the calendar bounds these series and none can be a hot key.
# Unbounded series, such as individual trades, are first split by `barflow.operators.segments`.
DAILY = Series(("ticker",), ("date",))
HOURLY = Series(("ticker",), ("hour_start",))


def filter_finite_closes(bars: DataFrame) -> DataFrame:
    """Keep bars with a finite close, as required by indicators."""
    return bars.filter(is_finite("close"))


def filter_positive_closes(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive close, as required by return statistics and models."""
    return bars.filter(is_positive("close"))


def closes_since(bars: DataFrame, start_date: date) -> DataFrame:
    """Return (ticker, date, close) from `start_date` onward, plus each ticker's last close before that date.

    Older history is reduced to that one row on the map side, so it never reaches a window's shuffle.
    """
    prior_closes = (
        bars.filter(F.col("date") < start_date)
        .groupBy("ticker")
        .agg(F.max("date").alias("date"), F.max_by("close", "date").alias("close"))
    )
    return prior_closes.unionByName(
        bars.filter(F.col("date") >= start_date).select(prior_closes.columns)
    )


def collect_sorted_by_date(*columns: str) -> Column:
    """Aggregate a ticker's daily rows into an array of (date, *columns) structs, oldest first."""
    return F.sort_array(F.collect_list(F.struct("date", *columns)))


def with_returns(bars: DataFrame) -> DataFrame:
    """Add `prev_close` and the simple `daily_return`, which is null on the first row and after a zero close."""
    return bars.withColumn("prev_close", DAILY.previous("close")).withColumn(
        "daily_return", relative_change("close", "prev_close")
    )


def clipped_returns(bars: DataFrame) -> DataFrame:
    """Return (ticker, date, daily_return) computed from positive closes and clipped to +/- `RETURN_LIMIT`."""
    return (
        with_returns(filter_positive_closes(bars))
        .filter(F.col("prev_close").isNotNull())
        .select(
            "ticker",
            "date",
            clip(F.col("daily_return"), RETURN_LIMIT).alias("daily_return"),
        )
    )
