"""Bars and liquidity metrics computed from current ticks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.numbers import finite_columns
from barhouse.functions.times import bucket_end
from barhouse.operators.asof import asof_join_within
from barhouse.sources.ticks import BOOK_LEVELS

# The tick fields that each query reads.
TRADE_FIELDS = ("last_price", "pvolume", "amount")
QUOTE_FIELDS = ("last_price", "bid_price_1", "ask_price_1")
BOOK_FIELDS = (
    "bid_price_1",
    "ask_price_1",
    *(f"{side}_vol_{level}" for side in ("bid", "ask") for level in BOOK_LEVELS),
)


def aggregate_ticks_to_minute_bars(ticks: DataFrame) -> DataFrame:
    """Build one-minute bars from ticks whose ``pvolume`` and ``amount`` are cumulative daily totals.

    A bar's volume is the increase in the running maximum, so it stays non-negative even if the total drops.
    It is null for the first bar of a day, since the volume traded before the first tick is unknown.
    """
    valid_ticks = ticks.withColumns(finite_columns(*TRADE_FIELDS)).filter(
        "last_price > 0 AND pvolume > 0 AND amount > 0"
    )
    minute_bars = valid_ticks.groupBy(
        "symbol", bucket_end("time", 1).alias("minute")
    ).agg(
        F.expr("min_by(last_price, time) AS open"),
        F.expr("max(last_price) AS high"),
        F.expr("min(last_price) AS low"),
        F.expr("max_by(last_price, time) AS close"),
        F.expr("max(pvolume) AS volume"),
        F.expr("max(amount) AS amount"),
        F.expr("count(*) AS tick_count"),
    )
    prior_window = "PARTITION BY symbol, date(minute) ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    increments = {
        name: F.expr(
            f"greatest({name}, max({name}) OVER ({prior_window})) - max({name}) OVER ({prior_window})"
        )
        for name in ("volume", "amount")
    }
    return minute_bars.withColumns(increments).withColumnRenamed("minute", "time")


def compute_book_liquidity(ticks: DataFrame) -> DataFrame:
    """Compute mean order book spread, depth and imbalance per symbol and day, over ticks with valid quotes."""

    def depth_sql(side: str) -> str:
        return " + ".join(f"greatest({side}_vol_{level}, 0)" for level in BOOK_LEVELS)

    book_metrics = ticks.withColumns(finite_columns(*BOOK_FIELDS)).selectExpr(
        "symbol",
        "date(time) AS trade_date",
        "IF(ask_price_1 > 0 AND bid_price_1 > 0, ask_price_1 > bid_price_1, NULL) AS quoted",
        "IF(quoted, 10000 * (ask_price_1 - bid_price_1) / ((ask_price_1 + bid_price_1) / 2), NULL) AS spread",
        f"IF(quoted, {depth_sql('bid')}, NULL) AS bids",
        f"IF(quoted, {depth_sql('ask')}, NULL) AS asks",
    )
    return book_metrics.groupBy("symbol", "trade_date").agg(
        F.expr("count(*) AS tick_count"),
        F.expr("count_if(quoted) AS quoted_ticks"),
        F.expr("count_if(NOT quoted) AS crossed_ticks"),
        F.expr("avg(spread) AS mean_spread_bps"),
        F.expr("avg(bids) AS mean_bid_depth"),
        F.expr("avg(asks) AS mean_ask_depth"),
        F.expr("avg(try_divide(bids - asks, bids + asks)) AS mean_imbalance"),
    )


def join_quotes_asof(
    bars: DataFrame, ticks: DataFrame, max_age_seconds: int = 60
) -> DataFrame:
    """Join each minute bar to the latest quote at or before its end time. Stale quotes yield nulls."""
    closes = bars.withColumns(finite_columns("close")).select("symbol", "time", "close")
    clean_ticks = ticks.withColumns(finite_columns(*QUOTE_FIELDS))
    quotes = clean_ticks.selectExpr(
        "symbol", "time AS known_at", "time AS quote_time", *QUOTE_FIELDS
    )
    return asof_join_within(closes, "time", quotes, max_age_seconds)
