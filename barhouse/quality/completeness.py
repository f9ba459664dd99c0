"""Find the days and minutes that have no bar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.sessions import (
    SESSION_MINUTES,
    session_minute,
    session_minute_time,
)
from barhouse.operators.trading_days import TradingCalendar

_WORD_BITS = 60


def find_missing_day_ranges(
    bars: DataFrame, security_master: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Return the ranges of consecutive trading days on which a listed stock has no bar, for use in backfills.

    ``security_master`` holds current records. Sentinel rows are added just outside each stock's listing period,
    so that every gap is a jump between adjacent day numbers, even for a stock with no bars at all.
    """
    listing_periods = security_master.filter("asset_type = 'stock'").select(
        "symbol",
        F.when(F.col("list_date").isNull(), 0)
        .otherwise(calendar.count_before("list_date"))
        .alias("day_before"),
        (calendar.count_before("delist_date") + 1).alias("day_after"),
    )
    bar_days = calendar.with_day_no(bars.select("symbol", "time")).join(
        listing_periods, "symbol"
    )
    sentinels = listing_periods.filter("day_before < day_after").selectExpr(
        "symbol", "explode(array(day_before, day_after))"
    )
    day_numbers = (
        bar_days.filter("day_no > day_before AND day_no < day_after")
        .select("symbol", "day_no")
        .union(sentinels)
    )
    lagged = day_numbers.selectExpr(
        "*", "lag(day_no) OVER (PARTITION BY symbol ORDER BY day_no) AS previous_no"
    )
    return lagged.filter("day_no - previous_no > 1").select(
        "symbol",
        calendar.day_at("previous_no + 1").alias("gap_start"),
        calendar.day_at("day_no - 1").alias("gap_end"),
        F.expr("bigint(day_no - previous_no - 1) AS missing_days"),
    )


def compute_minute_coverage(bars: DataFrame) -> DataFrame:
    """Compute the coverage of the 240 session minutes and the longest gap, per symbol and trading day.

    Each day is aggregated into a bitmap, in whose binary string the gaps are runs of zeros.
    """
    slots = bars.select(
        "symbol", "trade_date", (session_minute("time") - 1).alias("slot")
    )
    word_exprs = ", ".join(
        f"""reverse(lpad(bin(bit_or(IF(slot DIV {_WORD_BITS} = {word_index}, 1L << pmod(slot, {_WORD_BITS}), 0))),
                         {_WORD_BITS}, '0'))"""
        for word_index in range(SESSION_MINUTES // _WORD_BITS)
    )
    daily_bitmaps = slots.groupBy("symbol", "trade_date").agg(
        F.expr("count(slot) AS session_bars"),
        F.expr("count_if(slot IS NULL) AS off_session_bars"),
        F.expr(f"concat({word_exprs}) AS bitmap"),
    )
    gaps = daily_bitmaps.selectExpr(
        "*",
        "array_max(split(bitmap, '1+')) AS gap",
        "IF(gap = '', NULL, instr(bitmap, gap)) AS at",
    )
    return gaps.select(
        *daily_bitmaps.columns[:-1],
        F.expr(f"{SESSION_MINUTES} - session_bars AS missing_minutes"),
        F.expr("bigint(length(gap)) AS longest_gap"),
        session_minute_time("trade_date", "at").alias("longest_gap_start"),
    )
