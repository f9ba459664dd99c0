"""Validation rules that detect impossible or implausible bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import HALF_TICK, MEASURES
from barhouse.functions.numbers import finite_columns

HAS_MISSING_MEASURE = " OR ".join(f"{name} IS NULL" for name in MEASURES)

# Violation conditions for bars of any period with no missing measures. DAILY_RULES adds daily-only checks.
BAR_RULES = {
    "price": "least(open, high, low, close) <= 0",
    "range": "high < greatest(open, low, close) OR low > least(open, close)",
    "negative": "volume < 0 OR amount < 0",
    "amount": "volume > 0 AND (try_divide(amount, volume) < 0.99 * low OR try_divide(amount, volume) > 1.01 * high)",
}
DAILY_RULES = BAR_RULES | {
    "limit": f"high - high_limit > {HALF_TICK} OR low_limit - low > {HALF_TICK}",
    "paused": "is_paused = 1 AND volume > 0",
}


def find_rule_violations(daily_bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule. A bar with a ``missing`` measure skips the other rules."""
    bars = daily_bars.withColumns(finite_columns(*MEASURES, "high_limit", "low_limit"))
    violation_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in DAILY_RULES.items()
    )
    rule_expr = f"explode(IF({HAS_MISSING_MEASURE}, array('missing'), array({violation_exprs}))) AS rule"
    return bars.selectExpr("symbol", "time", rule_expr, "seq", "source").filter(
        "rule IS NOT NULL"
    )


def find_price_spikes(
    minute_bars: DataFrame,
    half_window: int = 5,
    threshold: float = 0.2,
    min_neighbours: int = 4,
) -> DataFrame:
    """Return bars whose close deviates by over ``threshold`` from the median of ``half_window`` same-day bars on each side."""
    priced_bars = minute_bars.withColumns(finite_columns("close")).filter("close > 0")
    neighbour_exprs = ", ".join(
        f"{window_func}(close, {offset}) OVER (PARTITION BY symbol, trade_date ORDER BY time)"
        for window_func in ("lag", "lead")
        for offset in range(1, half_window + 1)
    )
    with_neighbours = priced_bars.selectExpr(
        "symbol", "time", "close", "source", f"array({neighbour_exprs}) AS around"
    )
    # The median lies between the min and max, so only bars far from one of those need their neighbours sorted.
    candidates = with_neighbours.filter(
        f"close / array_min(around) - 1 > {threshold} OR close / array_max(around) - 1 < -{threshold}"
    )
    deviations = candidates.withColumn(
        "around", F.expr("sort_array(array_compact(around))")
    ).selectExpr(
        "symbol",
        "time",
        "close",
        "(get(around, int((size(around) - 1) / 2)) + get(around, int(size(around) / 2))) / 2 AS neighbour_median",
        "close / neighbour_median - 1 AS deviation",
        "size(around) AS neighbour_count",
        "source",
    )
    return deviations.filter(
        f"neighbour_count >= {min_neighbours} AND abs(deviation) > {threshold}"
    )
