"""Detect gaps in the daily table and backfill them from the market-data service."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.errors import require_positive
from barhouse.functions.bars import BAR_KEY
from barhouse.jobs.reply_loads import (
    REPLY_COLUMNS,
    get_raw_layer,
    get_reply_failures,
    quarantine_failed_replies,
)
from barhouse.jobs.request_ledger import ledgered
from barhouse.jobs.sync_planning import DEFAULT_CHUNK_SIZE, plan_backfill
from barhouse.lake.distribution import Written
from barhouse.lake.journal import merge_and_log
from barhouse.lake.layouts import DAILY_BARS, INSTRUMENTS
from barhouse.lake.table import Lake
from barhouse.operators.trading_days import TradingCalendar
from barhouse.quality.completeness import find_missing_day_ranges
from barhouse.sources import market_bars
from barhouse.sources.service import DEFAULT_CONCURRENCY, MarketService
from barhouse.workspace import cached, checkpointed

# Backfill outcomes for a missing day, ordered from worst to best.
OUTCOMES = ("unanswered", "failed", "empty", "filled")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillReport:
    """Result of a backfill run.

    ``days`` has one row per missing symbol and time, with its ``gap_start``, ``outcome`` and ``gap_closed``.
    """

    days: DataFrame = field(repr=False)
    written: Written
    failed_replies: int


def backfill_daily(
    spark: SparkSession,
    service: MarketService,
    lake_root: str,
    *,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> BackfillReport:
    """Backfill missing daily bars for listed stocks, treating any date with a stored bar as a trading day.

    Stocks come from the lake's security master. A bar is accepted only if its request covered that symbol and date.
    Only missing days are inserted, so existing bars never change and a rerun requests only the remaining gaps.
    A failed request does not stop the others: its days are reported as ``failed``.
    """
    require_positive(chunk_size=chunk_size, concurrency=concurrency)
    lake = Lake(spark, lake_root)
    table = lake.table(DAILY_BARS)
    table.recover()
    bars = table.read()
    calendar = TradingCalendar.of(bars)
    gaps = checkpointed(
        find_missing_day_ranges(bars, lake.table(INSTRUMENTS).read(), calendar)
    )
    gap_date = F.explode(calendar.days_between("gap_start", "gap_end + 1")).alias(
        "time"
    )
    missing_days = gaps.select("symbol", gap_date, "gap_start")

    with ledgered(service, lake, "backfill") as client:
        replies = client.fetch_bars(
            plan_backfill(gaps, chunk_size), concurrency, stop_at_failure=False
        )
        replies = market_bars.filter_by_period(replies, market_bars.DAILY)
        if client is service:
            get_raw_layer(lake).land(replies)
        report = _fill_gaps(lake, missing_days, replies, calendar)
    log.info("backfilled daily bars: %s", report)
    return report


def _fill_gaps(
    lake: Lake, missing_days: DataFrame, replies: DataFrame, calendar: TradingCalendar
) -> BackfillReport:
    """Merge the fetched bars for ``missing_days`` into the daily table and report each day's outcome."""
    join_keys = list(BAR_KEY)
    with cached(
        market_bars.open_bar_replies(replies, [*REPLY_COLUMNS, "stock_codes"])
    ) as parsed_replies:
        failed_reply_count = quarantine_failed_replies(parsed_replies, lake)
        new_bars = checkpointed(
            _get_requested_bars(parsed_replies).join(
                missing_days, join_keys, "left_semi"
            )
        )
        write_stats = merge_and_log(
            lake,
            DAILY_BARS,
            "backfill",
            new_bars,
            get_reply_failures(parsed_replies) if failed_reply_count else None,
        )
        filled_days = new_bars.select(
            *join_keys, F.lit(OUTCOMES.index("filled")).alias("filled")
        )
        day_outcomes = missing_days.join(
            _get_best_outcomes(parsed_replies, calendar), join_keys, "left"
        ).join(filled_days, join_keys, "left")
        outcome = F.get(
            F.lit(list(OUTCOMES)), F.coalesce("filled", "answer", F.lit(0))
        ).alias("outcome")
        gap_closed_sql = "every(outcome = 'filled') OVER (PARTITION BY symbol, gap_start) AS gap_closed"
        day_outcomes = checkpointed(
            day_outcomes.select(*join_keys, "gap_start", outcome).selectExpr(
                "*", gap_closed_sql
            )
        )
    return BackfillReport(day_outcomes, write_stats, failed_reply_count)


def _get_requested_bars(parsed_replies: DataFrame) -> DataFrame:
    """Return the latest bar per symbol and date, ignoring bars outside their request's symbols or date range."""
    filtered_replies = parsed_replies.withColumn(
        "items",
        F.expr("filter(items, item -> array_contains(stock_codes, item.symbol))"),
    )
    bars = market_bars.select_dated_bars(
        market_bars.bars_of(filtered_replies.drop("stock_codes", "batch_no", "status"))
    )
    return market_bars.with_lineage(
        market_bars.get_latest_bars(bars.filter("time BETWEEN start_date AND end_date"))
    )


def _get_best_outcomes(
    parsed_replies: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Return the best ``answer``, as an index into ``OUTCOMES``, for each symbol and trading day covered by a reply."""
    outcome_sql = f"IF(failure IS NULL, {OUTCOMES.index('empty')}, {OUTCOMES.index('failed')}) AS answer"
    requested_ranges = parsed_replies.selectExpr(
        "explode(stock_codes) AS symbol", "start_date", "end_date", outcome_sql
    ).distinct()
    requested_days = requested_ranges.withColumn(
        "time", F.explode(calendar.days_between("start_date", "end_date + 1"))
    )
    return requested_days.groupBy(*BAR_KEY).agg(F.max("answer").alias("answer"))
