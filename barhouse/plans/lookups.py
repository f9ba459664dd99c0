"""Store a feed's current bars as a lake table, then query it with partition pruning."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barhouse.functions.bars import MEASURES, PRICES
from barhouse.jobs.feed_merge import upsert_feed
from barhouse.lake import queries
from barhouse.lake.layouts import DAILY_BARS, MINUTE_BARS, Layout
from barhouse.lake.table import Lake, Table
from barhouse.plans import sql_fragments as sql
from barhouse.sources.tables import read_table

_DAILY_COLUMNS = (
    "symbol",
    "exchange",
    "time",
    *PRICES,
    "pre_close",
    "volume",
    "amount",
    "adj_factor",
)
_MINUTE_COLUMNS = ("symbol", "exchange", "time", *MEASURES, "trade_count")


def _build_table(
    spark: SparkSession, data_dir: str, feed_name: str, layout: Layout
) -> Table:
    table = Lake.empty(spark).table(layout)
    upsert_feed(read_table(spark, data_dir, feed_name), table)
    return table


def query_symbol_history(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] = ("605808.SH",),
    start: date = date(2023, 9, 15),
    end: date = date(2024, 1, 5),
) -> DataFrame:
    """Return the daily bars for the given symbols and date range."""
    table = _build_table(spark, data_dir, "daily_feed", DAILY_BARS)
    return queries.read_days(table, start, end, symbols).select(*_DAILY_COLUMNS)


QUERY_SYMBOL_HISTORY_SQL = f"""
SELECT {", ".join(_DAILY_COLUMNS)} FROM {sql.DAILY}
WHERE symbol = '605808.SH' AND time BETWEEN '2023-09-15' AND '2024-01-05'"""


def query_market_month(
    spark: SparkSession, data_dir: str, year: int = 2023, month: int = 9
) -> DataFrame:
    """Return the daily bars for all symbols in the given month."""
    table = _build_table(spark, data_dir, "daily_feed", DAILY_BARS)
    return queries.read_month(table, year, month).select(
        *_DAILY_COLUMNS, "year", "month"
    )


QUERY_MARKET_MONTH_SQL = f"""
SELECT {", ".join(_DAILY_COLUMNS)}, strftime(time, '%Y') AS year, strftime(time, '%m') AS month FROM {sql.DAILY}
WHERE time BETWEEN '2023-09-01' AND '2023-09-30'"""


def query_minute_range(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] = ("605808.SH",),
    start: datetime = datetime(2023, 12, 29, 14, 0),
    end: datetime = datetime(2024, 1, 3, 10, 30),
) -> DataFrame:
    """Return the minute bars for the given symbols and timestamp range."""
    table = _build_table(spark, data_dir, "minute_feed", MINUTE_BARS)
    return queries.read_minutes(table, start, end, symbols).select(
        *_MINUTE_COLUMNS, "bar_minute_key"
    )


QUERY_MINUTE_RANGE_SQL = f"""
SELECT {", ".join(_MINUTE_COLUMNS)}, strftime(time, '%Y%m%d%H%M') AS bar_minute_key FROM {sql.MINUTES}
WHERE symbol = '605808.SH' AND time BETWEEN '2023-12-29 14:00:00' AND '2024-01-03 10:30:00'"""


def query_trade_day(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 1, 2),
    exchanges: Sequence[str] | None = ("SH", "SZ"),
) -> DataFrame:
    """Return all minute bars for the given trade date and exchanges."""
    table = _build_table(spark, data_dir, "minute_feed", MINUTE_BARS)
    return queries.read_trade_day(table, day, exchanges).select(*_MINUTE_COLUMNS)


QUERY_TRADE_DAY_SQL = f"""
SELECT {", ".join(_MINUTE_COLUMNS)} FROM {sql.MINUTES} WHERE time::DATE = '2024-01-02' AND exchange IN ('SH', 'SZ')"""
