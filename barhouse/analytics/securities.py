"""Security master: current records, SCD Type 2 history and stock universes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.symbols import exchange_of
from barhouse.functions.text import is_one_of
from barhouse.operators.latest import latest_per_key
from barhouse.operators.ordering import with_previous, with_rank
from barhouse.operators.trading_days import TradingCalendar

TRACKED_COLUMNS = (
    "name",
    "board",
    "asset_type",
    "is_active",
    "list_date",
    "delist_date",
)


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each symbol's latest record by ``updated_at`` and ``seq``, filling a null exchange from the symbol."""
    latest_records = latest_per_key(
        records.filter("symbol IS NOT NULL"), ["symbol"], ["updated_at", "seq"]
    )
    return latest_records.withColumn(
        "exchange", F.coalesce("exchange", exchange_of("symbol"))
    )


def build_scd2_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per change to a symbol's ``TRACKED_COLUMNS``, valid until the next."""
    valid_records = records.filter("symbol IS NOT NULL AND updated_at IS NOT NULL")
    updates = latest_per_key(valid_records, ["symbol", "updated_at"], ["seq"]).select(
        "symbol", "updated_at", *TRACKED_COLUMNS
    )
    updates_with_previous = with_previous(
        updates, ["symbol"], ["updated_at"], TRACKED_COLUMNS
    )
    changes = updates_with_previous.filter(
        f"previous IS DISTINCT FROM struct({', '.join(TRACKED_COLUMNS)})"
    ).drop("previous")
    versions = with_rank(changes, ["symbol"], ["updated_at"])
    end_times = versions.selectExpr(
        "symbol", "rank - 1 AS rank", "updated_at AS valid_to"
    )
    return versions.join(end_times, ["symbol", "rank"], "left").selectExpr(
        "symbol",
        "int(rank) AS version_no",
        "updated_at AS valid_from",
        "valid_to",
        *TRACKED_COLUMNS,
    )


def filter_bars_to_universe(
    bars: DataFrame,
    security_master: DataFrame,
    asset_types: Sequence[str] = ("stock",),
    boards: Sequence[str] | None = None,
) -> DataFrame:
    """Filter bars by asset type, board and listing period, and add the exchange, name and board.

    ``security_master`` holds current records. A delisted stock keeps the bars from before its delisting.
    """
    universe = security_master.filter(is_one_of("asset_type", asset_types))
    if boards is not None:
        universe = universe.filter(is_one_of("board", boards))
    attributes = universe.select(
        "symbol", "exchange", "name", "board", "list_date", "delist_date"
    )
    enriched_bars = bars.drop("exchange").join(attributes, "symbol")
    listed_bars = enriched_bars.filter(
        "(time < list_date OR time >= delist_date) IS NOT TRUE"
    )
    return listed_bars.drop("list_date", "delist_date")


def build_daily_universe(
    bars: DataFrame, records: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Build the point-in-time universe of active, listed stocks from records updated before each trading day.

    Later records never change an earlier day, which prevents survivorship bias in backtests.
    ``tradable`` indicates whether the stock had an unpaused bar that day.
    """
    valid_records = records.filter("symbol IS NOT NULL AND updated_at IS NOT NULL")
    # Only the last record of a day takes effect, which limits each symbol to one row per calendar day.
    daily_records = latest_per_key(
        valid_records.selectExpr("*", "date(updated_at) + 1 AS since"),
        ["symbol", "since"],
        ["updated_at", "seq"],
    )
    intervals = daily_records.selectExpr(
        "*",
        "greatest(since, list_date) AS first_day",
        "least(lead(since) OVER (PARTITION BY symbol ORDER BY since), delist_date) AS end_day",
    )
    universe = intervals.filter("asset_type = 'stock' AND is_active").select(
        F.explode(calendar.days_between("first_day", "end_day")).alias("trade_date"),
        "symbol",
        "name",
        "board",
    )
    tradable_flags = bars.selectExpr(
        "time AS trade_date", "symbol", "is_paused IS DISTINCT FROM 1 AS tradable"
    )
    return universe.join(tradable_flags, ["symbol", "trade_date"], "left").selectExpr(
        *universe.columns, "tradable IS TRUE AS tradable"
    )
