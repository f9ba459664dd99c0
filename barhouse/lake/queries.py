"""Query bars by symbol, exchange and time range, with partition pruning.

Spark can't infer month, date or exchange partitions from a filter on ``time`` or ``symbol``, so each
reader adds the partition filters explicitly. Within a partition, sorted files let Parquet skip row groups.
Bars from overlapping archives are deduplicated on read, keeping the latest delivery.
"""

import calendar
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import MEASURES
from barhouse.functions.symbols import get_symbol_exchanges
from barhouse.functions.text import is_one_of
from barhouse.functions.times import EXCHANGE_ZONE
from barhouse.lake.history import get_history_cursor, find_stale_history_partitions
from barhouse.lake.layouts import (
    ARCHIVED_MINUTE_BARS,
    MINUTE_BARS,
    MINUTE_FEEDS,
    MINUTE_HISTORY,
)
from barhouse.lake.table import Lake, Table
from barhouse.operators.latest import latest_per_key
from barhouse.operators.sizing import exclude_keys, filter_by_keys
from barhouse.workspace import checkpoint_with_metrics

NameFilter = Sequence[str] | None

# Above this many directories, Spark's full parallel listing is faster than globbing each one for its exchanges.
_MAX_SEARCHED_FOLDERS = 100


def _read_bars(
    table: Table,
    symbols: NameFilter,
    exchanges: NameFilter,
    **partition_filter: NameFilter,
) -> DataFrame:
    if symbols is not None:
        symbol_exchanges = get_symbol_exchanges(symbols)
        exchanges = sorted(
            symbol_exchanges
            if exchanges is None
            else symbol_exchanges.intersection(exchanges)
        )
    has_many_dates = (
        len(partition_filter.get("trade_date") or ()) > _MAX_SEARCHED_FOLDERS
    )
    bars_df = table.read(
        partition_filter
        if has_many_dates
        else partition_filter | {"exchange": exchanges}
    )
    if symbols is not None:
        bars_df = bars_df.filter(is_one_of("symbol", symbols))
    if exchanges is not None:
        bars_df = bars_df.filter(is_one_of("exchange", exchanges))
    return _deduplicate_bars(table, bars_df)


def _deduplicate_bars(table: Table, df: DataFrame) -> DataFrame:
    bars_df = df.filter("symbol IS NOT NULL")
    if table.layout is not ARCHIVED_MINUTE_BARS:
        return bars_df
    # The key includes the partition columns, so Spark can still push partition filters down to the scan.
    return latest_per_key(bars_df, MINUTE_HISTORY.sort_order, MINUTE_HISTORY.newest_by)


def _get_year_keys(start: date, end: date) -> list[str]:
    return [f"{year:04}" for year in range(start.year, end.year + 1)]


def read_days(
    table: Table,
    start: date,
    end: date,
    symbols: NameFilter = None,
    exchanges: NameFilter = None,
) -> DataFrame:
    """Read bars from a daily or index table between ``start`` and ``end``, inclusive."""
    return _read_bars(
        table, symbols, exchanges, year=_get_year_keys(start, end)
    ).filter(
        f"""year || '-' || month BETWEEN '{start.isoformat():.7}' AND '{end.isoformat():.7}'
            AND time BETWEEN DATE '{start}' AND DATE '{end}'"""
    )


def read_month(
    table: Table, year: int, month: int, exchanges: NameFilter = None
) -> DataFrame:
    """Read one calendar month of bars from a daily or index table."""
    days_in_month = calendar.monthrange(year, month)[1]
    return read_days(
        table,
        date(year, month, 1),
        date(year, month, days_in_month),
        exchanges=exchanges,
    )


def read_minutes(
    table: Table,
    start: datetime,
    end: datetime,
    symbols: NameFilter = None,
    exchanges: NameFilter = None,
) -> DataFrame:
    """Read bars from a minute table between ``start`` and ``end``, inclusive.

    Naive datetimes are treated as exchange-local. Only date partitions within the range are listed, however long it is.
    """
    start, end = (
        t.astimezone(EXCHANGE_ZONE).replace(tzinfo=None) if t.tzinfo else t
        for t in (start, end)
    )
    trade_dates = [
        day
        for day in table.leading_values()
        if str(start.date()) <= day <= str(end.date())
    ]
    return _read_bars(table, symbols, exchanges, trade_date=trade_dates).filter(
        f"""trade_date BETWEEN DATE '{start.date()}' AND DATE '{end.date()}'
            AND time BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"""
    )


def read_all_minutes(
    lake: Lake,
    start: datetime = datetime.min,
    end: datetime = datetime.max,
    symbols: NameFilter = None,
) -> DataFrame:
    """Read imported, replayed and published minute bars, deduplicated by symbol and time.

    Replayed and published bars override imported history; between those two, the latest load takes precedence.
    ``feed`` identifies the selected bar's input, ``origin`` is its archive, vendor or source, and ``feed_count`` is
    the number of inputs containing the key. Imported bars come from the compacted history table, except for
    partitions awaiting compaction.
    """
    return _merge_minute_sources(
        lake, lambda table: read_minutes(table, start, end, symbols)
    ).drop("changed_in")


def read_minute_partitions(lake: Lake, partitions_df: DataFrame | None) -> DataFrame:
    """Like ``read_all_minutes``, for the given (trade_date, exchange) pairs or all if None. Includes ``changed_in``."""

    def read_table(table: Table) -> DataFrame:
        return _deduplicate_bars(
            table,
            table.read() if partitions_df is None else table.read_within(partitions_df),
        )

    return _merge_minute_sources(lake, read_table)


def _merge_minute_sources(
    lake: Lake, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    key_cols = MINUTE_BARS.sort_order
    merged_table = lake.table(MINUTE_BARS)
    bars_df = read_table(merged_table).selectExpr(
        *key_cols,
        *MEASURES,
        "feed",
        "source AS origin",
        "feeds",
        "changed_in",
        "1 AS trust",
    )
    if (archive_table := lake.table(ARCHIVED_MINUTE_BARS)).exists():
        imported_df = _read_imported_minutes(lake, read_table)
        bars_df = bars_df.union(
            imported_df.selectExpr(
                *key_cols, *MEASURES, f"'{MINUTE_FEEDS[0]}'", "path", "1", "NULL", "0"
            )
        )
        # Each side is already unique by key, so only overlapping dates need a shuffle.
        imported_dates = {
            *archive_table.leading_values(),
            *lake.table(MINUTE_HISTORY).leading_values(),
        }
        if overlapping_dates := sorted(
            imported_dates.intersection(merged_table.leading_values())
        ):
            is_overlapping = is_one_of("string(trade_date)", overlapping_dates)
            deduped_df = latest_per_key(
                bars_df.filter(is_overlapping),
                key_cols,
                ["trust"],
                F.expr("bit_or(feeds) AS seen"),
            )
            bars_df = bars_df.filter(~is_overlapping).unionByName(
                deduped_df.withColumn("feeds", F.col("seen")).drop("seen")
            )
    id_cols = ("symbol", "exchange", "time", "trade_date")
    return bars_df.selectExpr(
        *id_cols,
        *MEASURES,
        "feed",
        "origin",
        "bit_count(feeds) AS feed_count",
        "changed_in",
    )


def _read_imported_minutes(
    lake: Lake, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    cursor = get_history_cursor(lake)
    archive_table = lake.table(ARCHIVED_MINUTE_BARS)
    if cursor.position is None:
        return read_table(archive_table)
    compacted_df = read_table(lake.table(MINUTE_HISTORY))
    if cursor.is_current:
        return compacted_df
    stale_df, metrics = checkpoint_with_metrics(
        find_stale_history_partitions(cursor), "count(*) AS count"
    )
    if not metrics["count"]:
        return compacted_df
    recent_df = filter_by_keys(
        read_table(archive_table), stale_df, stale_df.columns
    ).select(compacted_df.columns)
    return exclude_keys(compacted_df, stale_df, stale_df.columns).union(recent_df)


def read_trade_day(table: Table, day: date, exchanges: NameFilter = None) -> DataFrame:
    """Read one trade date of bars from a minute table."""
    return _read_bars(table, None, exchanges, trade_date=[str(day)]).filter(
        f"trade_date = DATE '{day}'"
    )
