"""Backtest a moving-average crossover strategy across all symbols, with transaction costs and price limits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.analytics.returns import SYMBOL_WINDOW, with_adjusted_close
from barhouse.errors import require_positive
from barhouse.functions.bars import HALF_TICK
from barhouse.functions.numbers import finite_columns
from barhouse.operators.trading_days import TradingCalendar

# The short average must exceed the long one by this factor, so rounding can't trigger a signal on flat prices.
_SIGNAL_MARGIN = 1.000001

_ORDER_COUNT_COLUMNS = {"buys": "bought", "sells": "sold", "blocked": "blocked"}


def backtest_trend_strategy(
    bars: DataFrame, short_bars: int = 5, long_bars: int = 20, cost: float = 0.001
) -> DataFrame:
    """Return each symbol's position (``invested``), order flags and equity (``worth``) after every traded bar.

    Each account starts with 1 in cash. The target position is long while the ``short_bars`` moving average of
    adjusted closes exceeds the ``long_bars`` one, both excluding the current bar. Orders trade the full position
    at the close and pay the fraction ``cost`` of equity. Buys at limit-up and sells at limit-down are ``blocked``.

    The position equals the target on the last unblocked bar, so window functions can compute it without a loop.
    """
    require_positive(short_bars=short_bars, long_bars=long_bars)
    if not 0 <= cost < 1:
        raise ValueError(f"cost must be at least 0 and below 1, not {cost}")

    def sma_sql(window_size: int) -> str:
        return f"avg(adj_close) OVER ({SYMBOL_WINDOW} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"

    running_window = f"OVER ({SYMBOL_WINDOW} ROWS UNBOUNDED PRECEDING)"
    has_history = f"row_number() OVER ({SYMBOL_WINDOW}) > {max(short_bars, long_bars)}"
    signals = (
        with_adjusted_close(bars)
        .withColumns(finite_columns("high_limit", "low_limit"))
        .selectExpr(
            "*",
            f"{has_history} AND {sma_sql(short_bars)} > {_SIGNAL_MARGIN} * {sma_sql(long_bars)} AS wanted",
        )
    )
    at_limit = f"abs(close - IF(wanted, high_limit, low_limit)) <= {HALF_TICK}"
    positions = signals.selectExpr(
        "*",
        f"coalesce(last(IF({at_limit}, NULL, wanted), true) {running_window}, false) AS invested",
    )
    transitions = positions.selectExpr(
        "*",
        f"lag(invested, 1, false) OVER ({SYMBOL_WINDOW}) AS was_invested",
        f"try_divide(adj_close, lag(adj_close) OVER ({SYMBOL_WINDOW})) AS move",
    )
    growth_factor = F.expr(
        f"IF(was_invested, move, 1) * IF(invested <> was_invested, {1 - cost!r}D, 1)"
    )
    equity_window = (
        Window.partitionBy("symbol")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return transitions.withColumn(
        "worth", F.product(growth_factor).over(equity_window)
    ).selectExpr(
        "symbol",
        "time",
        "invested",
        "invested AND NOT was_invested AS bought",
        "was_invested AND NOT invested AS sold",
        "wanted <> invested AS blocked",
        "worth",
    )


def compute_daily_portfolio(
    accounts: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Compute order counts, end-of-day holdings and mean account equity for each date with a traded bar.

    Account state is forward-filled over dates without a bar. Before its first bar, an account has equity 1.
    """
    with_day_numbers = calendar.with_day_no(accounts)
    last_day = F.coalesce(
        F.expr(f"lead(day_no) OVER ({SYMBOL_WINDOW}) - 1"),
        calendar.count_before("NULL"),
    )
    day_ranges = with_day_numbers.withColumn("last_day", last_day)
    forward_filled = day_ranges.selectExpr(
        "*", "posexplode(sequence(day_no, last_day)) AS (age, day)"
    )
    daily_totals = forward_filled.groupBy("day").agg(
        *(
            F.expr(f"count_if(age = 0 AND {flag}) AS {name}")
            for name, flag in _ORDER_COUNT_COLUMNS.items()
        ),
        F.expr("count_if(invested) AS holdings"),
        F.expr("bool_or(age = 0) AS has_bars"),
        F.expr("count(*) AS opened"),
        F.expr("sum(worth) AS worth"),
    )
    # The unpartitioned window sees only one row per trading day, and every account is open by the last day.
    daily_totals = daily_totals.selectExpr(
        "*", "max(opened) OVER () AS accounts"
    ).filter("has_bars")
    equity = F.expr("(worth + (accounts - opened)) / accounts").alias("equity")
    return daily_totals.select(
        calendar.day_at("day").alias("time"), *_ORDER_COUNT_COLUMNS, "holdings", equity
    )
