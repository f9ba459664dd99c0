"""Per-symbol daily returns and the metrics derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.numbers import finite_columns

SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY time"


def drop_paused_bars(bars: DataFrame) -> DataFrame:
    """Drop bars for days when trading was suspended. A null flag is treated as not suspended."""
    return bars.filter("is_paused IS DISTINCT FROM 1")


def with_adjusted_close(bars: DataFrame) -> DataFrame:
    """Keep unpaused bars with a positive close and adjustment factor, and add their product as ``adj_close``."""
    valid_bars = (
        drop_paused_bars(bars)
        .withColumns(finite_columns("close", "adj_factor"))
        .filter("close > 0 AND adj_factor > 0")
    )
    return valid_bars.withColumn("adj_close", F.expr("close * adj_factor"))


def with_day_return(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive close and previous close, and add ``day_return``."""
    valid_bars = bars.withColumns(finite_columns("close", "pre_close")).filter(
        "close > 0 AND pre_close > 0"
    )
    return valid_bars.withColumn("day_return", F.expr("close / pre_close - 1"))


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute ``day_return`` for valid, unpaused bars. ``pre_close`` is already adjusted on ex-rights days."""
    return with_day_return(drop_paused_bars(bars))


def compute_adjusted_returns(bars: DataFrame) -> DataFrame:
    """Compute returns between consecutive traded days and cumulative growth, using adjusted prices."""
    price_ratios = with_adjusted_close(bars).selectExpr(
        "symbol",
        "time",
        f"lag(time) OVER ({SYMBOL_WINDOW}) AS previous_time",
        "adj_close",
        f"try_divide(adj_close, lag(adj_close) OVER ({SYMBOL_WINDOW})) AS ratio",
        f"try_divide(adj_close, first(adj_close) OVER ({SYMBOL_WINDOW})) AS growth",
    )
    return price_ratios.selectExpr(
        "* EXCEPT (ratio, growth)",
        "ratio - 1 AS simple_return",
        "ln(ratio) AS log_return",
        "growth",
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown in adjusted prices, with its peak, trough and recovery dates."""
    # Negate the date in the structs so that ties between peaks or drawdowns resolve to the earliest.
    running_peaks = with_adjusted_close(bars).selectExpr(
        "symbol",
        "time",
        "adj_close",
        f"max(struct(adj_close, -unix_date(time), time)) OVER ({SYMBOL_WINDOW} ROWS UNBOUNDED PRECEDING) AS peak",
    )
    drawdown_sql = "struct(1 - try_divide(adj_close, peak.adj_close) AS depth, -unix_date(time), time, peak)"
    with_max_drawdown = running_peaks.selectExpr(
        "*", f"max({drawdown_sql}) OVER (PARTITION BY symbol) AS worst"
    )
    drawdowns = with_max_drawdown.selectExpr(
        "symbol",
        "worst.depth AS max_drawdown",
        "IF(worst.depth > 0, worst.peak.time, NULL) AS peak_date",
        "IF(worst.depth > 0, worst.time, NULL) AS trough_date",
        "IF(time > trough_date AND adj_close >= worst.peak.adj_close, time, NULL) AS recovered",
    )
    return drawdowns.groupBy(*drawdowns.columns[:-1]).agg(
        F.expr("min(recovered) AS recovery_date")
    )


def compute_index_beta(
    bars: DataFrame, index_bars: DataFrame, index_symbol: str, min_days: int = 20
) -> DataFrame:
    """Compute each symbol's least-squares ``beta`` and ``alpha`` against an index, and their ``correlation``."""
    index_returns = with_day_return(
        index_bars.filter(F.col("symbol") == index_symbol)
    ).selectExpr("time", "day_return AS x")
    # A single index has at most one bar per calendar day, so it is always small enough to broadcast.
    paired_returns = (
        compute_daily_returns(bars)
        .selectExpr("symbol", "time", "day_return AS y")
        .join(F.broadcast(index_returns), "time")
    )
    regression_stats = paired_returns.groupBy("symbol").agg(
        F.expr("count(*) AS days"),
        F.expr("min(x) < max(x) AND min(y) < max(y) AS varies"),
        F.expr("try_divide(covar_pop(x, y), var_pop(x)) AS beta"),
        F.expr("avg(y) - try_divide(covar_pop(x, y), var_pop(x)) * avg(x) AS alpha"),
        F.expr(
            "try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))) AS correlation"
        ),
    )
    return regression_stats.filter(f"varies AND days >= {min_days}").drop("varies")
