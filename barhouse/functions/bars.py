"""Price bar column names and the expressions built on them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BAR_KEY = ("symbol", "time")
PRICES = ("open", "high", "low", "close")
MEASURES = (*PRICES, "volume", "amount")

# The tick size is 0.01, so prices within half a tick of each other are considered equal.
HALF_TICK = 0.005


def ohlcv_aggregates() -> list[Column]:
    """Return aggregates that roll up a group of bars, unique by ``time``, into one bar. Nulls are ignored."""
    return [
        F.expr("min_by(open, IF(open IS NULL, NULL, time)) AS open"),
        F.expr("max(high) AS high"),
        F.expr("min(low) AS low"),
        F.expr("max_by(close, IF(close IS NULL, NULL, time)) AS close"),
        F.expr("sum(volume) AS volume"),
        F.expr("sum(amount) AS amount"),
    ]


def vwap() -> Column:
    """Compute VWAP as ``amount / volume``. Returns null unless both are finite and the volume is positive."""
    return F.expr(
        "IF(volume > 0 AND volume < double('inf') AND abs(amount) < double('inf'), amount / volume, NULL)"
    )
