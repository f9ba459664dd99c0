"""Read quote snapshots (ticks) from market data service replies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barhouse.functions.numbers import parse_number
from barhouse.functions.times import payload_timestamp
from barhouse.operators.latest import latest_per_key
from barhouse.sources.payloads import TICK_TIME_KEYS, find_ticks
from barhouse.sources.replies import explode_items, parse_replies

BOOK_LEVELS = range(1, 6)

# Candidate payload keys for each tick field. The first key present is used.
TICK_KEYS = {
    "last_price": ("lastPrice",),
    "open": ("open",),
    "high": ("high",),
    "low": ("low",),
    "last_close": ("lastClose",),
    "amount": ("amount",),
    "volume": ("volume",),
    "pvolume": ("pvolume",),
    "stock_status": ("stockStatus",),
    "open_interest": ("openInt", "openInterest"),
    "last_settlement_price": ("lastSettlementPrice",),
    **{f"ask_price_{level}": (f"askPrice{level}",) for level in BOOK_LEVELS},
    **{f"bid_price_{level}": (f"bidPrice{level}",) for level in BOOK_LEVELS},
    **{f"ask_vol_{level}": (f"askVol{level}",) for level in BOOK_LEVELS},
    **{f"bid_vol_{level}": (f"bidVol{level}",) for level in BOOK_LEVELS},
}


def read_ticks(
    replies: DataFrame, fields: Sequence[str] = tuple(TICK_KEYS)
) -> DataFrame:
    """Return all ticks from successful replies, with ``reply_id, symbol, tick_no``, raw ``time`` and ``fields``.

    ``stock_status`` remains a string; the other fields are parsed as numbers. Supports streaming input.
    """
    payload_keys = {"time": TICK_TIME_KEYS} | {name: TICK_KEYS[name] for name in fields}
    ticks = explode_items(
        parse_replies(replies, find_ticks, payload_keys, keep=["reply_id"])
    ).drop("extra_json")
    numeric_columns = {
        name: parse_number(name) for name in fields if name != "stock_status"
    }
    return ticks.withColumns(numeric_columns).withColumnRenamed("item_no", "tick_no")


def timed_ticks(
    replies: DataFrame, fields: Sequence[str] = tuple(TICK_KEYS)
) -> DataFrame:
    """Return ticks with ``time`` parsed as a timestamp, dropping those where it is missing or invalid."""
    return (
        read_ticks(replies, fields)
        .withColumn("time", payload_timestamp("time"))
        .filter("time IS NOT NULL")
    )


def current_ticks(
    replies: DataFrame, fields: Sequence[str] = tuple(TICK_KEYS)
) -> DataFrame:
    """Deduplicate ticks by symbol and timestamp, keeping the last one in reply order."""
    return latest_per_key(
        timed_ticks(replies, fields), ["symbol", "time"], ["reply_id", "tick_no"]
    )
