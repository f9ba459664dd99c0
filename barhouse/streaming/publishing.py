"""Publish staged minute bars, service replies and archive deliveries to the curated tables.

Corrections can arrive arbitrarily late, so these jobs avoid streaming state, which would have to expire.
Instead, they compare each batch with the existing table data.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barhouse.errors import require_positive
from barhouse.jobs.feed_merge import publish_feed
from barhouse.jobs.file_import import get_archive_failures, quarantine
from barhouse.jobs.minute_import import read_minute_records
from barhouse.jobs.reply_loads import (
    REPLY_COLUMNS,
    get_raw_layer,
    get_reply_failures,
    quarantine_failed_replies,
)
from barhouse.lake.archive_store import DEFAULT_PART_SIZE, ArchiveStore
from barhouse.lake.journal import Journal
from barhouse.lake.layouts import (
    DAILY_BARS,
    MINUTE_BARS,
    MINUTE_DELIVERIES,
    UNPUBLISHED_MINUTES,
)
from barhouse.lake.state import STREAMED_DAILY_WATERMARK, Watermark
from barhouse.lake.table import Lake
from barhouse.operators.feeds import has_partition_keys
from barhouse.operators.sizing import semi_join
from barhouse.sources import market_bars
from barhouse.sources.deliveries import MINUTE_FILES, filter_importable_files
from barhouse.sources.records import rejected_records, valid_records
from barhouse.streaming.runner import start_stream
from barhouse.workspace import cached

log = logging.getLogger(__name__)


def publish_minutes(
    staged: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert staged minute bars into the minute table, keeping the highest ``seq`` regardless of arrival order.

    Rows missing a time or exchange are counted and written to an error table. Each batch rewrites the days it
    changes, so this job is best run after the close. For continuous intraday runs, see ``close_of_day``.
    """

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        write_result = publish_feed(batch, lake, MINUTE_BARS)
        with cached(batch.filter(~has_partition_keys()).distinct()) as rejected_rows:
            if rejected_count := rejected_rows.count():
                lake.table(UNPUBLISHED_MINUTES).append_new(rejected_rows)
        log.info(
            "batch %d: published %s; %d rows can't be published",
            batch_no,
            write_result,
            rejected_count,
        )

    return start_stream(staged, lake, "publish_minutes", process_batch, every)


def publish_raw_daily(
    lake: Lake, every: str | None = None, files_per_batch: int | None = None
) -> StreamingQuery:
    """Run ``publish_daily_replies`` on the replies that ``land_replies`` writes to the lake's raw layer."""
    return publish_daily_replies(
        get_raw_layer(lake).stream(market_bars.DAILY, files_per_batch), lake, every
    )


def publish_daily_replies(
    replies: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert daily bars from incoming replies into the daily table, then advance its watermark.

    The last bar in reply order is kept regardless of arrival order, and ``sightings`` counts the replies
    that contained the bar. Failed replies are quarantined.
    """
    reply_columns = [name for name in REPLY_COLUMNS if name in replies.columns]
    watermark = Watermark(lake.spark, lake.location(STREAMED_DAILY_WATERMARK))

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        with cached(
            market_bars.open_bar_replies(batch, reply_columns)
        ) as parsed_replies:
            failures = (
                get_reply_failures(parsed_replies)
                if quarantine_failed_replies(parsed_replies, lake)
                else None
            )
            incoming_bars = market_bars.select_dated_bars(
                market_bars.bars_of(parsed_replies)
            )
            latest_bars = market_bars.get_latest_bars(
                incoming_bars, F.expr("count(DISTINCT reply_id) AS sightings")
            )
            load_id = f"stream-{batch_no}"
            bars = market_bars.with_lineage(latest_bars).withColumn(
                "load_id", F.lit(load_id)
            )
            merge_options = {
                "newest_by": ["reply_id"],
                "carried": _build_count_merge_exprs(load_id),
            }
            if (
                last_time := Journal(lake, DAILY_BARS)
                .merge("replies", bars, failures, **merge_options)
                .last_time
            ):
                watermark.advance_to(datetime.fromisoformat(last_time).date())

    daily_replies = market_bars.filter_by_period(replies, market_bars.DAILY)
    return start_stream(
        daily_replies, lake, "publish_daily_replies", process_batch, every
    )


def _build_count_merge_exprs(load_id: str) -> dict[str, str]:
    """Build merge expressions that sum ``sightings``. Stored bars with this ``load_id`` are not counted again."""
    existing_count = (
        f"max(IF(NOT _new AND load_id = '{load_id}', sightings, NULL)) OVER {{key}}"
    )
    return {
        "sightings": f"coalesce({existing_count}, sum(sightings) OVER {{key}})",
        "load_id": f"IF(bool_or(_new) OVER {{key}}, '{load_id}', load_id)",
    }


def publish_minute_archives(
    deliveries: DataFrame,
    lake: Lake,
    every: str | None = None,
    part_size: int = DEFAULT_PART_SIZE,
) -> StreamingQuery:
    """Import minute archives as they arrive, keeping the readable delivery with the highest ``file_id`` per path.

    Each delivery is recorded in a delivery log after its bars are written, so an older delivery that
    arrives out of order is skipped without being unpacked.
    """
    require_positive(part_size=part_size)
    delivery_log = lake.table(MINUTE_DELIVERIES)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        imported_files = (
            delivery_log.read().groupBy("path").agg(F.expr("max(file_id) AS held_id"))
        )
        new_files = (
            batch.select("path", "file_id")
            .join(imported_files, "path", "left")
            .filter("(file_id <= held_id) IS NOT TRUE")
        )
        # Use a semi join rather than an IN list: thousands of IDs would bloat every plan and task in the batch.
        with cached(
            read_minute_records(semi_join(batch, new_files, ["file_id"]))
        ) as records:
            failures = None
            if not rejected_records(records).isEmpty():
                quarantine(records, lake)
                failures = get_archive_failures(records)
            readable_files = new_files.join(
                records.filter("reason = 'archive'"), "file_id", "left_anti"
            )
            with cached(
                readable_files.groupBy("path").agg(F.expr("max(file_id) AS file_id"))
            ) as latest_files:
                bars = semi_join(valid_records(records), latest_files, ["file_id"])
                ArchiveStore(lake, part_size).replace(latest_files, bars, failures)
                delivery_log.append(
                    latest_files.withColumn("batch_no", F.lit(batch_no))
                )

    return start_stream(
        filter_importable_files(deliveries, MINUTE_FILES),
        lake,
        "publish_minute_archives",
        process_batch,
        every,
    )
