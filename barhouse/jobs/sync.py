"""Sync daily bars from the market-data service into the lake."""

import logging
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.errors import require_positive
from barhouse.functions.times import EXCHANGE_ZONE
from barhouse.jobs.reply_loads import (
    REPLY_COLUMNS,
    get_raw_layer,
    get_reply_failures,
    quarantine_failed_replies,
)
from barhouse.jobs.request_ledger import ledgered
from barhouse.jobs.sync_planning import DEFAULT_CHUNK_SIZE, plan_requests
from barhouse.lake.distribution import Written
from barhouse.lake.journal import merge_and_log
from barhouse.lake.layouts import DAILY_BARS
from barhouse.lake.state import DAILY_WATERMARK, Watermark, parse_day
from barhouse.lake.table import Lake
from barhouse.operators.lookup import checkpoint_for_joins
from barhouse.sources import market_bars
from barhouse.sources.sectors import WHOLE_MARKET_SECTOR
from barhouse.sources.service import DEFAULT_CONCURRENCY, MarketService
from barhouse.sources.universe import discover_symbols, read_symbol_file

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncReport:
    """Write statistics and the number of quarantined replies for a sync."""

    written: Written = Written()
    failed_replies: int = 0

    def __add__(self, other: "SyncReport") -> "SyncReport":
        return SyncReport(
            self.written + other.written, self.failed_replies + other.failed_replies
        )


def sync_daily(
    spark: SparkSession,
    service: MarketService,
    lake_root: str,
    start_date: str | date,
    end_date: str | date,
    *,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    concurrency: int = DEFAULT_CONCURRENCY,
    symbol_file: str | None = None,
    incremental: bool = False,
    watermark_location: str | None = None,
    months_per_commit: int = 1,
    keep_raw: bool = False,
    load_id: str | None = None,
) -> SyncReport:
    """Fetch the universe's daily bars for an inclusive date range and merge them into the daily table.

    The universe is read from ``symbol_file`` and defaults to the A-shares listed by the service. Bars that were
    not requested are dropped, and failed replies returned by the service go to an error table.

    The range is loaded in batches of ``months_per_commit`` calendar months. An incremental sync starts after
    the watermark and advances it after each batch is written, but never past today. ``load_id`` is
    stored on every bar.

    The first failed request to a live service raises ``ServiceError``. Successful live replies are always saved to the
    raw layer, so the next sync sends only the unanswered requests. ``keep_raw`` also saves recorded replies.
    """
    require_positive(
        chunk_size=chunk_size,
        concurrency=concurrency,
        months_per_commit=months_per_commit,
    )
    start = parse_day(start_date)
    end = parse_day(end_date)
    lake = Lake(spark, lake_root)
    watermark = Watermark(spark, watermark_location or lake.location(DAILY_WATERMARK))
    if incremental and (last_synced := watermark.read()):
        start = max(start, last_synced + timedelta(days=1))
    if start > end:
        log.info("nothing to sync up to %s", end)
        return SyncReport()

    universe = (
        read_symbol_file(spark, symbol_file)
        if symbol_file
        else _fetch_listed_symbols(spark, service)
    )
    report = SyncReport()
    symbols = checkpoint_for_joins(universe.select("symbol"))
    with (
        ledgered(service, lake, "sync") as run_service,
        closing(
            _ReplyLoader(lake, keep_raw and run_service is service, load_id)
        ) as loader,
    ):
        for batch_start, batch_end in _iter_month_ranges(start, end, months_per_commit):
            requests = plan_requests(universe, batch_start, batch_end, chunk_size)
            report += loader.load(
                run_service.fetch_bars(requests, concurrency),
                symbols,
                batch_start,
                batch_end,
            )
            if incremental:
                watermark.advance_to(min(batch_end, datetime.now(EXCHANGE_ZONE).date()))
            log.info("synced through %s: %s", batch_end, report)
    return report


class _ReplyLoader:
    """Merges replies one batch at a time. Recorded replies cover every batch and are parsed only once."""

    def __init__(self, lake: Lake, keep_raw: bool, load_id: str | None):
        self._lake = lake
        self._keep_raw = keep_raw
        self._load_id = load_id
        self._replies = self._opened = None

    def load(
        self, replies: DataFrame, universe: DataFrame, start: date, end: date
    ) -> SyncReport:
        """Merge the latest bar per symbol and date for the universe, from ``start`` through ``end``."""
        failed_count = 0 if replies is self._replies else self._open(replies)
        received_bars = market_bars.bars_of(
            self._opened.drop("start_date", "end_date", "batch_no", "status")
        )
        in_range = market_bars.select_dated_bars(received_bars).filter(
            f"time BETWEEN DATE '{start}' AND DATE '{end}'"
        )
        bars = market_bars.with_lineage(
            market_bars.get_latest_bars(in_range.join(universe, "symbol", "left_semi"))
        )
        bars = bars.withColumn("load_id", F.lit(self._load_id))
        failures = get_reply_failures(self._opened) if failed_count else None
        return SyncReport(
            merge_and_log(self._lake, DAILY_BARS, "sync", bars, failures), failed_count
        )

    def _open(self, replies: DataFrame) -> int:
        self.close()
        daily_replies = market_bars.filter_by_period(replies, market_bars.DAILY)
        if self._keep_raw:
            get_raw_layer(self._lake).land(daily_replies)
        self._replies, self._opened = (
            replies,
            market_bars.open_bar_replies(daily_replies, REPLY_COLUMNS).persist(),
        )
        return quarantine_failed_replies(self._opened, self._lake)

    def close(self) -> None:
        """Unpersist the parsed replies."""
        if self._opened is not None:
            self._opened.unpersist()


def _fetch_listed_symbols(spark: SparkSession, service: MarketService) -> DataFrame:
    sector = spark.range(1).select(F.lit(WHOLE_MARKET_SECTOR).alias("sector_name"))
    return discover_symbols(service.fetch_sectors(sector, concurrency=1))


def _iter_month_ranges(
    start: date, end: date, months: int
) -> Iterator[tuple[date, date]]:
    while start <= end:
        year, month_index = divmod(start.year * 12 + start.month - 1 + months, 12)
        next_start = date(year, month_index + 1, 1)
        yield start, min(end, next_start - timedelta(days=1))
        start = next_start
