"""Column expressions for the exchange trading calendar."""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class TradingCalendar:
    """Calendar of trading days: Monday to Friday, excluding holidays."""

    holidays: tuple[date, ...]

    @classmethod
    def from_table(cls, holidays_df: DataFrame) -> "TradingCalendar":
        """Build a calendar from the distinct `closed_on` dates.

        Collecting to the driver is safe: there are only a few holidays per year, regardless of market data volume.
        """
        holiday_rows = holidays_df.select("closed_on").dropna().distinct().collect()
        return cls(tuple(sorted(row.closed_on for row in holiday_rows)))

    def is_open(self, day: Column) -> Column:
        holiday_epoch_days = [(holiday - _EPOCH).days for holiday in self.holidays]
        return (F.weekday(day) < 5) & ~F.unix_date(day).isin(holiday_epoch_days)

    def days_in(self, start: Column, end: Column) -> Column:
        """Return an array of the trading days in [start, end), or null if either bound is null."""
        trading_days = F.filter(F.sequence(start, F.date_sub(end, 1)), self.is_open)
        return F.when(start < end, trading_days).when(start >= end, F.array())

    def days_after(self, day: Column, count: int) -> Column:
        """Return an array of the next `count` trading days after `day`."""
        candidate_days = F.sequence(
            F.date_add(day, 1), F.date_add(day, self._longest_stretch(count))
        )
        return F.slice(F.filter(candidate_days, self.is_open), 1, count)

    def _longest_stretch(self, count: int) -> int:
        """Return an upper bound on the calendar days needed to cover `count` trading days from any start date."""
        base_days = 7 * -(-count // 5)
        holidays = np.array(self.holidays, dtype="datetime64[D]")
        end_dates = np.busday_offset(
            holidays, count, roll="backward", holidays=holidays
        )
        return base_days + int((end_dates - holidays).astype(int).max(initial=0))
