"""Live views for traders: five-minute bars, the quote board and price alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barhouse.analytics.resampling import resample_minutes
from barhouse.functions.bars import BAR_KEY, MEASURES
from barhouse.functions.numbers import finite_columns
from barhouse.functions.times import hour_key
from barhouse.lake.layouts import Layout, by_market, double_columns_ddl
from barhouse.lake.table import Lake
from barhouse.operators.feeds import deduplicate_skewed_symbols
from barhouse.operators.latest import latest_per_key, top_per_key
from barhouse.operators.lookup import join_lookup
from barhouse.operators.trading_days import TradingCalendar
from barhouse.sources.ticks import timed_ticks
from barhouse.streaming.runner import publish_aggregate, start_stream
from barhouse.workspace import stored


def _hour_partition_columns() -> dict[str, Column]:
    # Bars are labelled by end time, so the 10:00 bar belongs to hour 09 and no bucket spans two partitions.
    return {"hour": hour_key("time - INTERVAL 1 MICROSECOND")}


# Both tables are partitioned by hour so that a batch rewrites only the affected hours.
LIVE_MINUTES = Layout(
    "live/minute_bars_1m",
    f"symbol string, time timestamp_ntz, seq bigint, {double_columns_ddl(*MEASURES)}, hour string",
    BAR_KEY,
    ("hour",),
    _hour_partition_columns,
)
LIVE_FIVE_MINUTE_BARS = Layout(
    "live/minute_bars_5m",
    f"symbol string, time timestamp_ntz, {double_columns_ddl(*MEASURES)}, bar_count bigint, hour string",
    BAR_KEY,
    ("hour",),
    _hour_partition_columns,
)

_QUOTE_MEASURES = (
    "last_price",
    "bid_price_1",
    "ask_price_1",
    "bid_vol_1",
    "ask_vol_1",
    "volume",
    "amount",
)
QUOTE_BOARD = Layout(
    "live/quote_board",
    f"""symbol string, time timestamp_ntz, reply_id bigint, {double_columns_ddl(*_QUOTE_MEASURES)}, stock_status string,
        tick_count bigint, market string""",
    ("symbol",),
    ("market",),
    by_market,
)

PRICE_ALERTS = Layout(
    "live/price_alerts",
    """symbol string, trade_date date, direction string, seq bigint, time timestamp_ntz, close double,
       reference_close double""",
    ("symbol", "direction"),
    ("trade_date",),
)


def maintain_five_minute_bars(
    feed: DataFrame, lake: Lake, every: str | None = None, max_delay_minutes: int = 10
) -> StreamingQuery:
    """Keep five-minute bars up to date as partial, resent and late minute bars arrive.

    Aggregates such as max and sum don't support retraction, so the latest minute bars are stored and used to
    recompute the affected hours. Rows ingested more than ``max_delay_minutes`` after their event time are left to
    the daily publishing job.
    """
    minute_table = lake.table(LIVE_MINUTES)
    five_minute_table = lake.table(LIVE_FIVE_MINUTE_BARS)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        minute_table.merge(
            deduplicate_skewed_symbols(batch), newest_by=["seq"], cache=False
        )
        five_minute_table.overwrite(
            resample_minutes(
                minute_table.read_partitions_of(minute_table.conform(batch)), 5
            )
        )

    on_time_bars = feed.filter(
        f"ingested_at <= time + INTERVAL {max_delay_minutes} MINUTES"
    )
    return start_stream(
        on_time_bars.select(*BAR_KEY, "seq", *MEASURES),
        lake,
        "five_minute_bars",
        process_batch,
        every,
    )


def maintain_quote_board(
    tick_replies: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest quote and ``tick_count`` for each symbol. The streaming state is one row per symbol."""
    ticks = timed_ticks(tick_replies, [*_QUOTE_MEASURES, "stock_status"])
    latest_quotes = latest_per_key(
        ticks,
        ["symbol"],
        ["time", "reply_id", "tick_no"],
        F.expr("count(*) AS tick_count"),
    )
    return publish_aggregate(latest_quotes, lake, QUOTE_BOARD, every)


def previous_closes(daily_bars: DataFrame) -> DataFrame:
    """Return each positive daily close with ``valid_from`` (the next day) and ``valid_until`` (exclusive).

    The result is eagerly materialized, sorted by ``valid_until``, so a batch can skip all but the last few days.
    """
    closes = daily_bars.withColumns(finite_columns("close")).filter("close > 0")
    valid_until_sql = (
        "lead(time) OVER (PARTITION BY symbol ORDER BY time) + 1 AS valid_until"
    )
    intervals = closes.selectExpr(
        "symbol", "time + 1 AS valid_from", valid_until_sql, "close AS reference_close"
    )
    return stored(
        intervals.sortWithinPartitions(F.asc_nulls_last("valid_until")),
        "previous-closes",
    )


def _get_reference_closes(closes: DataFrame, batch: DataFrame) -> DataFrame:
    """Return each symbol's reference close for each trade date in the batch."""
    calendar = TradingCalendar.of(batch.selectExpr("trade_date AS time"))
    start, end = calendar.bounds()
    valid_closes = closes.filter(
        f"valid_from <= DATE '{end}' AND (valid_until IS NULL OR valid_until > DATE '{start}')"
    )
    trade_dates = F.explode(calendar.days_between("valid_from", "valid_until")).alias(
        "trade_date"
    )
    return valid_closes.select("symbol", trade_dates, "reference_close")


def raise_price_alerts(
    feed: DataFrame,
    closes: DataFrame,
    lake: Lake,
    every: str | None = None,
    threshold: float = 0.02,
) -> StreamingQuery:
    """Alert on the first move of more than ``threshold`` from the previous close, per symbol, day and direction.

    ``closes`` is the output of ``previous_closes``. Every version of a minute bar is evaluated, and alerts are never
    retracted.
    """
    alerts_table = lake.table(PRICE_ALERTS)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        classified = join_lookup(
            batch, _get_reference_closes(closes, batch), ["symbol", "trade_date"]
        ).selectExpr(
            "*",
            f"""CASE WHEN close / reference_close > {1 + threshold} THEN 'up'
                     WHEN close / reference_close < {1 - threshold} THEN 'down' END AS direction""",
        )
        first_alerts = top_per_key(
            classified.filter("direction IS NOT NULL"),
            PRICE_ALERTS.sort_order,
            ["seq"],
            1,
            "place",
        )
        alerts_table.merge(first_alerts, newest_by=["-seq"])

    valid_bars = feed.withColumns(finite_columns("close")).filter(
        "close > 0 AND time IS NOT NULL AND symbol IS NOT NULL"
    )
    prices = valid_bars.selectExpr(*BAR_KEY, "date(time) AS trade_date", "seq", "close")
    return start_stream(prices, lake, "price_alerts", process_batch, every)
