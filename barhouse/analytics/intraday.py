"""Intraday metrics computed from minute bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import MEASURES, PRICES, vwap
from barhouse.functions.numbers import finite_columns
from barhouse.functions.sessions import (
    SESSION_MINUTES,
    session_minute,
    session_minute_time,
)
from barhouse.functions.symbols import exchange_of

SYMBOL_DAY_WINDOW = "PARTITION BY symbol, trade_date"


def session_bars(bars: DataFrame) -> DataFrame:
    """Filter to bars within the trading session and add ``minute_no``."""
    return bars.withColumn("minute_no", session_minute("time")).filter(
        "minute_no IS NOT NULL"
    )


def with_vwap(bars: DataFrame) -> DataFrame:
    """Add each bar's ``vwap`` and the cumulative ``day_volume`` and ``day_vwap`` over the day's traded bars."""
    running_window = (
        f"OVER ({SYMBOL_DAY_WINDOW} ORDER BY time ROWS UNBOUNDED PRECEDING)"
    )
    running_totals = bars.withColumn("vwap", vwap()).selectExpr(
        "*",
        f"sum(IF(vwap IS NULL, 0, volume)) {running_window} AS day_volume",
        f"sum(IF(vwap IS NULL, 0, amount)) {running_window} AS day_amount",
    )
    return running_totals.selectExpr(
        "* EXCEPT (day_amount)", "try_divide(day_amount, day_volume) AS day_vwap"
    )


def fill_gaps(bars: DataFrame) -> DataFrame:
    """Return all 240 session minutes for every symbol and date that has a bar with a positive close.

    Missing minutes are forward-filled from the previous close that day, with zero volume and amount. Each bar
    is exploded into the minutes up to the next bar, which avoids building and joining a time grid.
    """
    valid_bars = (
        session_bars(bars).withColumns(finite_columns(*MEASURES)).filter("close > 0")
    )
    day_window = f"OVER ({SYMBOL_DAY_WINDOW} ORDER BY time)"
    slot_ranges = valid_bars.selectExpr(
        "*",
        f"IF(row_number() {day_window} = 1, 1, minute_no) AS first_slot",
        f"lead(minute_no, 1, {SESSION_MINUTES + 1}) {day_window} - 1 AS last_slot",
    )
    slots = slot_ranges.selectExpr(
        "*", "explode(sequence(first_slot, last_slot)) AS slot"
    )
    return slots.withColumn(
        "time", session_minute_time("trade_date", "slot")
    ).selectExpr(
        "symbol",
        "time",
        *(
            f"CASE WHEN slot = minute_no THEN {name} WHEN slot > minute_no THEN close END AS {name}"
            for name in PRICES
        ),
        *(
            f"IF(slot = minute_no, {name}, 0) AS {name}"
            for name in ("volume", "amount")
        ),
        "slot <> minute_no AS filled",
    )


def compute_volume_profile(bars: DataFrame) -> DataFrame:
    """Compute each session minute's mean share of daily volume per exchange, over symbol-days with all 240 bars."""
    valid_bars = (
        session_bars(bars).withColumns(finite_columns("volume")).filter("volume >= 0")
    )
    with_daily_totals = valid_bars.selectExpr(
        "symbol",
        "minute_no",
        "volume",
        f"count(*) OVER ({SYMBOL_DAY_WINDOW}) AS day_bars",
        f"sum(volume) OVER ({SYMBOL_DAY_WINDOW}) AS day_volume",
    )
    full_day_bars = with_daily_totals.filter(
        f"day_bars = {SESSION_MINUTES} AND day_volume > 0"
    )
    volume_shares = full_day_bars.groupBy(
        exchange_of("symbol").alias("exchange"), "minute_no"
    ).agg(
        F.expr("count(*) AS symbol_days"),
        F.expr("avg(volume / day_volume) AS mean_share"),
    )
    return volume_shares.withColumn(
        "clock", session_minute_time("DATE '2000-01-01'", "minute_no")
    ).selectExpr(
        "exchange",
        "substr(string(clock), 12, 5) AS minute_of_day",
        "symbol_days",
        "mean_share",
        "sum(mean_share) OVER (PARTITION BY exchange ORDER BY minute_no) AS cumulative_share",
    )


def compute_realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute the daily root sum of squared log returns between session bars, excluding overnight returns."""
    valid_bars = (
        session_bars(bars).withColumns(finite_columns("close")).filter("close > 0")
    )
    log_returns = valid_bars.selectExpr(
        "symbol",
        "trade_date",
        f"ln(close / lag(close) OVER ({SYMBOL_DAY_WINDOW} ORDER BY time)) AS move",
    )
    return (
        log_returns.filter("move IS NOT NULL")
        .groupBy("symbol", "trade_date")
        .agg(
            F.expr("count(*) AS return_count"),
            F.expr("sqrt(sum(move * move)) AS volatility"),
            F.expr("sqrt(sum(IF(move < 0, move * move, 0))) AS downside_volatility"),
            F.expr("max(abs(move)) AS largest_move"),
        )
    )
