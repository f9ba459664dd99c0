"""Market-wide analytics: top movers, breadth, limit-up streaks and momentum."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.analytics.returns import (
    SYMBOL_WINDOW,
    with_adjusted_close,
    compute_daily_returns,
    drop_paused_bars,
)
from barhouse.functions.bars import HALF_TICK
from barhouse.functions.numbers import finite_columns
from barhouse.operators.latest import top_per_key
from barhouse.operators.ordering import with_rank


def find_top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top ``gainers`` and ``losers`` by return, and the most ``traded`` symbols by turnover."""
    with_returns = bars.withColumns(
        finite_columns("close", "pre_close", "amount")
    ).selectExpr(
        "*",
        "IF(close > 0 AND pre_close > 0 AND is_paused IS DISTINCT FROM 1, close / pre_close - 1, NULL) AS move",
    )
    unpivoted = with_returns.selectExpr(
        "time",
        "symbol",
        "stack(3, 'gainers', move, 'losers', -move, 'traded', amount) AS (ranking, size)",
    )
    leaders = top_per_key(
        unpivoted.filter("size > 0"),
        ["time", "ranking"],
        ["size DESC", "symbol"],
        top_n,
        "position",
    )
    return leaders.selectExpr(
        "time",
        "ranking",
        "position",
        "symbol",
        "IF(ranking = 'losers', -size, size) AS value",
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Compute advancers, decliners, limit moves, turnover and the exact median return per exchange and day.

    The median uses a distributed ranking because Spark's built-in median collects each group in a single task.
    """
    returns = compute_daily_returns(bars).withColumns(
        finite_columns("amount", "high_limit", "low_limit")
    )
    projected = returns.selectExpr(
        "time",
        "exchange",
        "symbol",
        "day_return",
        "amount",
        "tinyint(sign(close - pre_close)) AS direction",
        f"abs(close - high_limit) <= {HALF_TICK} AS at_top",
        f"abs(close - low_limit) <= {HALF_TICK} AS at_bottom",
    )
    ranked = with_rank(projected, ["time", "exchange"], ["day_return", "symbol"])
    daily_breadth = ranked.groupBy("time", "exchange").agg(
        F.expr("count_if(direction > 0) AS advancers"),
        F.expr("count_if(direction < 0) AS decliners"),
        F.expr("count_if(direction = 0) AS unchanged"),
        F.expr("count_if(at_top) AS limit_up"),
        F.expr("count_if(at_bottom) AS limit_down"),
        F.expr("coalesce(sum(amount), 0) AS amount"),
        F.expr(
            "avg(IF(2 * rank BETWEEN group_size AND group_size + 2, day_return, NULL)) AS median_return"
        ),
    )
    return daily_breadth.selectExpr(
        "*",
        "sum(advancers - decliners) OVER (PARTITION BY exchange ORDER BY time) AS advance_decline_line",
    )


def find_limit_up_streaks(bars: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive sessions that closed limit-up. Paused days don't break a streak."""
    sessions = drop_paused_bars(bars).withColumns(
        finite_columns("close", "high_limit", "amount")
    )
    flagged = sessions.selectExpr(
        "*",
        f"(high_limit > 0 AND abs(close - high_limit) <= {HALF_TICK}) IS TRUE AS at_top",
    )
    # Gaps and islands: bars in a streak share the same running count of non-limit-up sessions.
    with_streak_ids = flagged.selectExpr(
        "*",
        f"count_if(NOT at_top) OVER ({SYMBOL_WINDOW} ROWS UNBOUNDED PRECEDING) AS run",
        f"lead(time) OVER ({SYMBOL_WINDOW}) IS NULL AS is_last",
    )
    streaks = (
        with_streak_ids.filter("at_top")
        .groupBy("symbol", "run")
        .agg(
            F.expr("min(time) AS start_date"),
            F.expr("max(time) AS end_date"),
            F.expr("count(*) AS days"),
            F.expr("sum(amount) AS amount"),
            F.expr("bool_or(is_last) AS ongoing"),
        )
    )
    return streaks.filter(f"days >= {min_days}").drop("run")


def compute_momentum_quintiles(bars: DataFrame) -> DataFrame:
    """Bucket symbols into monthly quintiles by prior-month return, and average prior- and current-month returns."""
    month_ends = (
        with_adjusted_close(bars)
        .groupBy("symbol", F.expr("trunc(time, 'MONTH') AS month_start"))
        .agg(F.expr("max_by(adj_close, time) AS price"))
    )

    def lagged_price_sql(months: int) -> str:
        lagged = f"(lag(struct(month_start, price), {months}) OVER (PARTITION BY symbol ORDER BY month_start))"
        return f"IF(add_months({lagged}.month_start, {months}) = month_start, {lagged}.price, NULL)"

    returns = month_ends.selectExpr(
        "symbol",
        "month_start",
        f"try_divide({lagged_price_sql(1)}, {lagged_price_sql(2)}) - 1 AS past_return",
        f"try_divide(price, {lagged_price_sql(1)}) - 1 AS month_return",
    ).filter("past_return IS NOT NULL AND month_return IS NOT NULL")
    ranked = with_rank(returns, ["month_start"], ["past_return", "symbol"])
    return ranked.groupBy(
        "month_start", F.expr("int(5 * (rank - 1) DIV group_size + 1) AS quintile")
    ).agg(
        F.expr("count(*) AS symbol_count"),
        F.expr("avg(past_return) AS mean_past_return"),
        F.expr("avg(month_return) AS mean_return"),
    )
