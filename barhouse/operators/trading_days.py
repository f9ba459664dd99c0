"""The trading calendar."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class TradingCalendar:
    """Sorted trading days, numbered from 1.

    There is at most one entry per calendar day (about 250 a year, regardless of the number of symbols),
    so the calendar is small enough to embed in query plans as a literal.
    """

    def __init__(self, days: Iterable[date]):
        self._dates = sorted(set(days))
        dates_csv = ",".join(day.isoformat() for day in self._dates)
        self._days = f"CAST(array_remove(split('{dates_csv}', ','), '') AS ARRAY<DATE>)"

    @classmethod
    def of(cls, daily_bars: DataFrame) -> "TradingCalendar":
        """Build a calendar from the distinct dates in ``daily_bars``."""
        return cls(
            daily_bars.select("time").distinct().agg(F.collect_list("time")).first()[0]
        )

    def bounds(self) -> tuple[date, date]:
        """Return the first and last trading days, or ``(date.max, date.min)`` if the calendar is empty."""
        return (
            (self._dates[0], self._dates[-1]) if self._dates else (date.max, date.min)
        )

    def days_between(self, start: str, end: str) -> Column:
        """Return an array of the trading days in ``[start, end)``. A null bound leaves that side unbounded."""
        in_range = (
            f"({start} IS NULL OR _day >= {start}) AND ({end} IS NULL OR _day < {end})"
        )
        return F.expr(f"filter({self._days}, _day -> {in_range})")

    def count_before(self, day: str) -> Column:
        """Count the trading days before ``day``, or all trading days if it is null."""
        return F.size(self.days_between("NULL", day))

    def day_at(self, day_no: str) -> Column:
        """Return the trading day at the 1-based position ``day_no``."""
        return F.expr(f"get({self._days}, {day_no} - 1)")

    def with_day_no(self, daily_bars: DataFrame) -> DataFrame:
        """Add the trading day number as ``day_no``, dropping bars on non-trading days."""
        calendar_df = daily_bars.sparkSession.sql(
            f"SELECT col AS time, pos + 1 AS day_no FROM posexplode({self._days})"
        )
        return daily_bars.join(F.broadcast(calendar_df), "time")
