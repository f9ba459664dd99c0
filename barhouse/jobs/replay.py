"""Rebuild curated tables from the raw layer after a vendor error or a change to the cleaning rules."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from barhouse.functions.bars import MEASURES
from barhouse.jobs.feed_merge import tag_with_feed
from barhouse.lake.distribution import Written
from barhouse.lake.journal import merge_and_log
from barhouse.lake.layouts import DAILY_BARS, MINUTE_BARS
from barhouse.lake.raw import RawReplies
from barhouse.lake.table import Lake
from barhouse.sources import market_bars
from barhouse.workspace import cached

_LINEAGE_COLUMNS = ("reply_id", "vendor", "fetched_at")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MinuteReplayReport:
    """Write statistics for a minute replay, and the number of bars dropped for unparseable timestamps."""

    written: Written
    bars_without_time: int


def replay_daily(
    spark: SparkSession,
    raw_root: str,
    lake_root: str,
    *,
    vendor: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
) -> Written:
    """Upsert the latest raw daily bar per symbol and date into the daily table.

    The keyword arguments filter raw partitions; every bar in those partitions' payloads is replayed.
    """
    replies = RawReplies(spark, raw_root).read(
        market_bars.DAILY, vendor, first_date, last_date
    )
    bars = market_bars.select_dated_bars(
        market_bars.bars_of(market_bars.open_bar_replies(replies, _LINEAGE_COLUMNS))
    )
    latest_bars = market_bars.with_lineage(market_bars.get_latest_bars(bars))
    return merge_and_log(Lake(spark, lake_root), DAILY_BARS, "replay", latest_bars)


def replay_minutes(
    spark: SparkSession,
    raw_root: str,
    lake_root: str,
    *,
    vendor: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
) -> MinuteReplayReport:
    """Upsert the latest raw one-minute bar per symbol and normalized timestamp into the minute table."""
    replies = RawReplies(spark, raw_root).read(
        market_bars.ONE_MINUTE, vendor, first_date, last_date
    )
    bars = market_bars.select_timestamped_bars(
        market_bars.bars_of(
            market_bars.open_bar_replies(replies, _LINEAGE_COLUMNS, MEASURES)
        )
    )
    with cached(
        market_bars.get_latest_bars(bars, F.expr("count(*) AS copies"))
    ) as latest_bars:
        invalid_time_count = (
            latest_bars.filter("time IS NULL")
            .selectExpr("coalesce(sum(copies), 0)")
            .first()[0]
        )
        valid_bars, merge_exprs = tag_with_feed(
            market_bars.with_lineage(latest_bars.filter("time IS NOT NULL")), "reply"
        )
        write_stats = merge_and_log(
            Lake(spark, lake_root),
            MINUTE_BARS,
            "replay",
            valid_bars,
            carried=merge_exprs,
            cache=False,
        )
    if invalid_time_count:
        log.warning(
            "%d minute bars under %s have no readable time",
            invalid_time_count,
            raw_root,
        )
    return MinuteReplayReport(write_stats, invalid_time_count)
