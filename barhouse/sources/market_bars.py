"""Parse price bars from market-data service replies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import BAR_KEY
from barhouse.functions.numbers import parse_number
from barhouse.functions.symbols import has_exchange
from barhouse.functions.times import payload_date, payload_timestamp
from barhouse.operators.latest import latest_per_key
from barhouse.sources.payloads import find_bars
from barhouse.sources.replies import explode_items, parse_replies

DAILY, ONE_MINUTE = "1d", "1m"
REPLY_ORDER = ("reply_id", "bar_no")

# Vendor aliases for a bar's time and measures. The first key present takes precedence, even if its value is null.
TIME_KEYS = ("time", "timestamp", "trade_time", "datetime", "date", "t")
MEASURE_KEYS = {
    "open": ("open", "o"),
    "high": ("high", "h"),
    "low": ("low", "l"),
    "close": ("close", "c"),
    "volume": ("volume", "vol", "v"),
    "amount": ("amount", "amt", "turnover", "value"),
    "turnover_rate": ("turnover_rate", "turnrate"),
    "open_interest": ("open_interest", "openInterest", "openInt", "oi"),
    "settle": ("settle", "settlement", "settle_price", "lastSettlementPrice"),
    "adj_factor": ("adj_factor", "factor"),
}

_KNOWN_KEYS = frozenset(TIME_KEYS).union(*MEASURE_KEYS.values())


def filter_by_period(df: DataFrame, period: str) -> DataFrame:
    """Filter replies or bars to one period. Apply before ``open_bar_replies``, which blocks predicate pushdown."""
    return df.filter(F.col("period") == period)


def open_bar_replies(
    replies: DataFrame,
    keep: Sequence[str] = ("reply_id",),
    measures: Sequence[str] = tuple(MEASURE_KEYS),
    extras: bool = False,
) -> DataFrame:
    """Parse each reply into one row with its ``failure`` and its bars as ``items``, leaving values as strings."""
    fields = {"ts_raw": TIME_KEYS} | {name: MEASURE_KEYS[name] for name in measures}
    return parse_replies(
        replies, find_bars, fields, keep, _KNOWN_KEYS if extras else None
    )


def bars_of(parsed_replies: DataFrame) -> DataFrame:
    """Explode parsed replies into one row per bar, with numeric measures and the unparsed time in ``ts_raw``."""
    bars = explode_items(parsed_replies).withColumnRenamed("item_no", "bar_no")
    return bars.withColumns(
        {name: parse_number(name) for name in bars.columns if name in MEASURE_KEYS}
    )


def select_dated_bars(bars: DataFrame) -> DataFrame:
    """Keep bars that have an exchange and a valid date, and add that date as ``time``."""
    dated_bars = bars.filter(has_exchange("symbol")).withColumn(
        "time", payload_date("ts_raw")
    )
    return dated_bars.filter("time IS NOT NULL")


def select_timestamped_bars(bars: DataFrame) -> DataFrame:
    """Keep bars that have an exchange, and add their timestamp as ``time`` (null if unparseable)."""
    return bars.filter(has_exchange("symbol")).withColumn(
        "time", payload_timestamp("ts_raw")
    )


def get_latest_bars(bars: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest bar for each symbol and time, by reply order."""
    return latest_per_key(
        bars.drop("ts_raw", "extra_json"), BAR_KEY, REPLY_ORDER, *aggregates
    )


def with_lineage(bars: DataFrame) -> DataFrame:
    """Rename a bar's reply columns to the lake's ``source`` and ``ingested_at``."""
    return bars.withColumnsRenamed({"vendor": "source", "fetched_at": "ingested_at"})


def extra_keys() -> Column:
    """Return the sorted keys of ``extra_json`` as a comma-separated string column."""
    return F.expr("array_join(sort_array(json_object_keys(extra_json)), ',')")
