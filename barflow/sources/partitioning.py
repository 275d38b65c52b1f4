"""Table partitioning by time period and ticker hash bucket."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, unique key and partitioning scheme for reads and rewrites.

    `time` is the date or timestamp column and `grain` is the period length. A `partitioned` table has one directory per
    period, with files sorted by bucket, so Parquet statistics can skip other buckets without needing a directory and a
    small file for each. Other tables are written as is, without an extra shuffle.

    Updates rewrite whole logical partitions: one bucket of one month, or of one day if `grain` is "day".
    """

    schema: StructType
    key: Sequence[str] = ()
    time: str | None = None
    grain: Literal["year", "month", "day"] = "year"
    partitioned: bool = False
    buckets: int = 1

    def period(self) -> Column:
        """Return the start date of each row's period."""
        row_date = (
            F.to_date(self.time)
            if self.time
            else F.lit(date.fromordinal(_EPOCH_ORDINAL))
        )
        return row_date if self.grain == "day" else F.trunc(row_date, self.grain)

    def bucket(self) -> Column:
        return (
            F.pmod(F.xxhash64("ticker"), self.buckets).cast("int")
            if self.buckets > 1
            else F.lit(0)
        )

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the `period` and `bucket` columns used by the partition filters."""
        return df.withColumns({"period": self.period(), "bucket": self.bucket()})

    @property
    def _part(self) -> str:
        start_date_expr = (
            f"trunc({self.time}, 'month')"
            if self.time and self.grain == "year"
            else "period"
        )
        return f"unix_date({start_date_expr}) * {self.buckets}L + bucket"

    def parts_of(self, df: DataFrame) -> frozenset[int]:
        """Collect the logical partition IDs in `df`. The result size is bounded by the date range and bucket count."""
        return frozenset(
            part_id
            for (part_id,) in self.placed(df)
            .selectExpr(self._part)
            .distinct()
            .collect()
        )

    def periods_of(self, df: DataFrame) -> list[date]:
        return sorted(
            period for (period,) in df.select(self.period()).distinct().collect()
        )

    def in_periods(self, dates: Iterable[date]) -> Column:
        """Build a filter for the periods containing `dates`, pruning on both the partition and time columns."""
        start_fields = {"year": {"month": 1, "day": 1}, "month": {"day": 1}, "day": {}}[
            self.grain
        ]
        periods = {day.replace(**start_fields) for day in dates}
        time_filter = (
            F.col(self.time) >= min(periods) if self.time and periods else F.lit(True)
        )
        return (
            _build_in_predicate("period", (f"DATE'{period}'" for period in periods))
            & time_filter
        )

    def in_buckets_of(self, tickers_df: DataFrame) -> Column:
        return _build_in_predicate(
            "bucket",
            (
                bucket
                for (bucket,) in tickers_df.select(self.bucket()).distinct().collect()
            ),
        )

    def in_parts(self, part_ids: frozenset[int]) -> Column:
        """Build a filter for the partitions. A month with all buckets selected uses one literal to keep the plan small."""
        bucket_counts = Counter(part_id // self.buckets for part_id in part_ids)
        full_period_ids = (
            epoch_day * self.buckets
            for epoch_day, count in bucket_counts.items()
            if count == self.buckets
        )
        remaining_ids = (
            part_id
            for part_id in part_ids
            if bucket_counts[part_id // self.buckets] < self.buckets
        )
        return (
            self.in_periods(
                date.fromordinal(_EPOCH_ORDINAL + epoch_day)
                for epoch_day in bucket_counts
            )
            & _build_in_predicate(
                "bucket", (part_id % self.buckets for part_id in part_ids)
            )
            & (
                _build_in_predicate(f"{self._part} - bucket", full_period_ids)
                | _build_in_predicate(self._part, remaining_ids)
            )
        )


def _build_in_predicate(expression: str, literals: Iterable) -> Column:
    """Build an IN predicate from SQL text, since `isin` makes one JVM call per value."""
    in_list = ", ".join(sorted(set(map(str, literals))))
    return F.expr(f"{expression} IN ({in_list})") if in_list else F.lit(False)
