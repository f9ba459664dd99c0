"""Prices adjusted for dividends and splits, computed at query time from raw prices and adjustment factors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.bars import HALF_TICK, PRICES
from barhouse.functions.numbers import finite_columns
from barhouse.operators.asof import asof_join_by_day
from barhouse.operators.trading_days import TradingCalendar

_SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY time"
_FULL_HISTORY_WINDOW = (
    f"OVER ({_SYMBOL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)
_FORWARD_PRICE_EXPRS = [
    f"{price} * factor / latest_factor AS fwd_{price}" for price in PRICES
]

FACTOR_TOLERANCE = 0.001


def adjust_daily_bars(bars: DataFrame) -> DataFrame:
    """Compute backward-adjusted (raw times factor) and forward-adjusted (scaled to the latest raw price) prices.

    A missing or non-positive ``adj_factor`` is forward-filled from the symbol's last valid factor.
    """
    last_valid_factor = "last(IF(adj_factor > 0, adj_factor, NULL), true)"
    with_factors = bars.withColumns(finite_columns(*PRICES, "adj_factor")).selectExpr(
        "symbol",
        "time",
        *PRICES,
        f"{last_valid_factor} OVER ({_SYMBOL_WINDOW} ROWS UNBOUNDED PRECEDING) AS factor",
        f"{last_valid_factor} {_FULL_HISTORY_WINDOW} AS latest_factor",
    )
    backward_price_exprs = [f"{price} * factor AS back_{price}" for price in PRICES]
    return with_factors.selectExpr(
        "symbol",
        "time",
        "close",
        "factor",
        *backward_price_exprs,
        *_FORWARD_PRICE_EXPRS,
    )


def adjust_minute_bars(minute_bars: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Adjust minute prices using the symbol's latest daily factor on or before each bar's date."""
    valid_daily_bars = daily_bars.withColumns(finite_columns("adj_factor")).filter(
        "adj_factor > 0"
    )
    factors = valid_daily_bars.selectExpr(
        "symbol",
        "time AS known_at",
        "time AS factor_date",
        "adj_factor AS factor",
        f"last(adj_factor) {_FULL_HISTORY_WINDOW} AS latest_factor",
    )
    bars = minute_bars.withColumns(
        finite_columns(*PRICES) | {"trade_date": F.expr("date(time)")}
    )
    return asof_join_by_day(bars, "trade_date", factors).selectExpr(
        "symbol",
        "time",
        "factor_date",
        "factor",
        "close * factor AS back_close",
        *_FORWARD_PRICE_EXPRS,
    )


def find_ex_rights_events(bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Find the dates on which ``pre_close`` differs from the previous trading day's close.

    The ratio of the two prices is the implied change in the adjustment factor. ``agrees`` indicates whether
    the vendor's factor changed by the same ratio.
    """
    clean_bars = bars.withColumns(finite_columns("close", "pre_close", "adj_factor"))
    with_previous = calendar.with_day_no(clean_bars).selectExpr(
        "*", f"lag(struct(day_no, close, adj_factor)) OVER ({_SYMBOL_WINDOW}) AS before"
    )
    events = with_previous.filter(
        f"""before.day_no = day_no - 1 AND pre_close > 0 AND before.close > 0
            AND abs(before.close - pre_close) > {HALF_TICK}"""
    ).selectExpr(
        "symbol",
        "time AS ex_date",
        "before.close / pre_close AS ratio",
        "IF(adj_factor > 0 AND before.adj_factor > 0, adj_factor / before.adj_factor, NULL) AS vendor_ratio",
    )
    return events.withColumns(
        {
            "cumulative_factor": F.product("ratio").over(
                Window.partitionBy("symbol").orderBy("ex_date")
            ),
            "agrees": F.expr(
                f"abs(try_divide(vendor_ratio, ratio) - 1) <= {FACTOR_TOLERANCE}"
            ),
        }
    )
