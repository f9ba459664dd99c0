"""Test streaming jobs with late data, restarts and replayed micro-batches."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from barhouse.lake.archive_store import ArchiveStore
from barhouse.lake.layouts import (
    DAILY_BARS,
    FAILED_REPLIES,
    MINUTE_BARS,
    REJECTED_RECORDS,
    UNPUBLISHED_MINUTES,
)
from barhouse.lake.state import STREAMED_DAILY_WATERMARK, Watermark
from barhouse.streaming import live_views, monitoring, publishing
from barhouse.streaming.runner import read_staging
from tests.support.build import (
    archive,
    make_bar,
    make_delivery,
    make_df,
    reply,
    write_parquet,
)
from tests.support.compare import collect_tuples

A = "600000.SH"


def at(minute: float) -> datetime:
    return datetime(2024, 1, 2, 10) + timedelta(minutes=minute)


def minute_row(seq: int, minute: float, close: float = 10.0, delay: float = 0) -> dict:
    return make_bar(seq, A, at(minute), close, ingested_at=at(minute + delay))


@pytest.fixture
def feed(spark, lake, monkeypatch):
    """Return a function that streams two batches through a job.

    The job crashes after applying the second batch but before committing it, so that batch is replayed on restart.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch

    def crash_before_commit(writer, apply_batch):
        def apply_and_crash(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise OSError("power cut")

        return original_foreach_batch(writer, apply_and_crash)

    def run_with_replay(
        job, table: str, first_batch: list[dict], second_batch: list[dict]
    ) -> None:
        staging_dir = Path(lake.location("staging"))
        write_parquet(staging_dir / "first.parquet", table, first_batch)
        stream_df = read_staging(spark, str(staging_dir), table)
        job(stream_df, lake).awaitTermination()
        write_parquet(staging_dir / "second.parquet", table, second_batch)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", crash_before_commit)
            job(stream_df, lake).awaitTermination()
        job(stream_df, lake).awaitTermination()

    return run_with_replay


def test_publish_minutes_keeps_highest_version(feed, lake):
    null_symbol_bar = make_bar(9, None, at(1))
    first_batch = [minute_row(5, 1), minute_row(2, 2), null_symbol_bar]
    second_batch = [
        minute_row(1, 1),
        minute_row(6, 2),
        null_symbol_bar,
        make_bar(8, A, None),
    ]
    feed(publishing.publish_minutes, "minute_feed", first_batch, second_batch)
    assert collect_tuples(lake.table(MINUTE_BARS).read(), "minute(time)", "seq") == [
        (1, 5),
        (2, 6),
    ]
    assert collect_tuples(lake.table(UNPUBLISHED_MINUTES).read(), "seq") == [(8,), (9,)]


def test_replies_are_counted_once_and_late_reply_does_not_overwrite_newer(
    feed, spark, lake
):
    def make_daily_reply(reply_id: int, *days: int) -> dict:
        return reply(
            reply_id,
            {A: [{"time": f"2024010{day}", "close": reply_id} for day in days]},
        )

    second_batch = [
        make_daily_reply(3, 2, 2),
        make_daily_reply(7, 3, 5),
        reply(8, None, status=500),
    ]
    feed(
        publishing.publish_daily_replies,
        "market_replies",
        [make_daily_reply(5, 2, 3, 4)],
        second_batch,
    )
    bars = collect_tuples(
        lake.table(DAILY_BARS).read(), "day(time)", "close", "sightings"
    )
    assert bars == [(2, 5.0, 2), (3, 7.0, 2), (4, 5.0, 1), (5, 7.0, 1)]
    assert Watermark(spark, lake.location(STREAMED_DAILY_WATERMARK)).read() == date(
        2024, 1, 5
    )
    assert collect_tuples(lake.table(FAILED_REPLIES).read(), "reply_id") == [(8,)]


def test_only_newer_readable_delivery_replaces_archive(feed, lake):
    monday_record = "1.SH,2024-01-01 09:31:00"
    tuesday_record = "1.SH,2024-01-02 09:31:00"
    first_batch = [
        archive(file_id, f"{name}.zip", monday_record)
        for file_id, name in enumerate(["moved", "late", "cut", "emptied"], 10)
    ]
    second_batch = [
        archive(20, "moved.zip", monday_record),
        archive(21, "moved.zip", tuesday_record),
        archive(1, "late.zip", tuesday_record),
        make_delivery(22, "cut.zip", b"PK made-up damage"),
        archive(23, "emptied.zip", "no symbol,no time"),
    ]
    feed(
        publishing.publish_minute_archives, "minute_archives", first_batch, second_batch
    )
    rows = collect_tuples(
        ArchiveStore(lake).read(), "path", "file_id", "day(trade_date)"
    )
    assert rows == [("cut.zip", 12, 1), ("late.zip", 11, 1), ("moved.zip", 21, 2)]
    assert collect_tuples(lake.table(REJECTED_RECORDS).read(), "file_id", "reason") == [
        (22, "archive"),
        (23, "symbol"),
    ]


def test_revised_minute_replaces_previous_version_in_five_minute_bar(feed, lake):
    first_batch = [minute_row(1, -1, close=99.0), minute_row(2, 0, close=11.0)]
    second_batch = [
        minute_row(3, -1, close=10.0, delay=10),
        minute_row(4, 0, close=50.0, delay=10.1),
        minute_row(5, 1),
    ]
    feed(live_views.maintain_five_minute_bars, "minute_feed", first_batch, second_batch)
    bars_df = lake.table(live_views.LIVE_FIVE_MINUTE_BARS).read()
    assert collect_tuples(bars_df, "time", "open", "high", "volume", "bar_count") == [
        (at(0), 10, 11, 200, 2),
        (at(5), 10, 10, 100, 1),
    ]


def test_late_quote_is_counted_but_does_not_replace_latest_quote(feed, lake):
    def make_quote_reply(reply_id: int, minute: int) -> dict:
        return reply(reply_id, {A: {"time": str(at(minute)), "lastPrice": reply_id}})

    feed(
        live_views.maintain_quote_board,
        "tick_replies",
        [make_quote_reply(2, 5)],
        [make_quote_reply(1, 5), make_quote_reply(3, 4)],
    )
    assert collect_tuples(
        lake.table(live_views.QUOTE_BOARD).read(), "time", "last_price", "tick_count"
    ) == [(at(5), 2.0, 3)]


def test_alert_is_raised_once_for_first_triggering_row(feed, spark, lake):
    daily_bars = [
        make_bar(1, A, date(2023, 12, 29), 10.0),
        make_bar(2, A, date(2024, 1, 1), None),
        make_bar(3, A, date(2024, 1, 2), 50.0),
    ]
    closes_df = live_views.previous_closes(make_df(spark, "daily_feed", daily_bars))
    first_batch = [
        minute_row(5, 1, close=10.3),
        minute_row(6, 2, close=9.7),
        minute_row(1, 3, close=10.1),
    ]
    second_batch = [
        minute_row(4, 4, close=10.4),
        minute_row(7, 2, close=10.0),
        minute_row(8, 5, close=9.0),
    ]
    feed(
        lambda stream_df, lake: live_views.raise_price_alerts(
            stream_df, closes_df, lake
        ),
        "minute_feed",
        first_batch,
        second_batch,
    )
    alerts_df = lake.table(live_views.PRICE_ALERTS).read()
    assert collect_tuples(alerts_df, "direction", "seq", "reference_close") == [
        ("down", 6, 10.0),
        ("up", 4, 10.0),
    ]


def test_outages_span_batches_and_late_rows_fill_gaps(feed, lake):
    first_batch = [minute_row(seq, minute) for seq, minute in enumerate([0, 5, 13, 30])]
    second_batch = [
        minute_row(seq, minute) for seq, minute in enumerate([9, 16, 35.5, 90, 180], 10)
    ]
    feed(monitoring.watch_for_outages, "minute_feed", first_batch, second_batch)
    outages = collect_tuples(
        monitoring.read_outages(lake), "source", "silent_from", "silent_seconds"
    )
    assert outages == [
        ("unknown", at(16), 840),
        ("unknown", at(30), 330),
        ("unknown", at(35.5), 3270),
    ]


def test_ingest_lag_deduplicates_rows_across_batches(feed, lake):
    first_batch = [minute_row(1, 1, delay=-0.5), minute_row(2, 2, delay=1)]
    feed(
        monitoring.monitor_ingest_lag,
        "minute_feed",
        first_batch,
        [*first_batch, minute_row(3, 3, delay=2), minute_row(4, 59, delay=1)],
    )
    hourly_lag_df = lake.table(monitoring.INGEST_LAG).read()
    metrics = collect_tuples(
        hourly_lag_df,
        "hour_start",
        "row_count",
        "early_rows",
        "late_rows",
        "max_lag_seconds",
    )
    assert metrics == [(at(0), 3, 1, 1, 120.0), (at(60), 1, 0, 0, 60.0)]


def test_ingest_lag_counts_arbitrarily_late_rows(feed, lake):
    feed(
        monitoring.monitor_ingest_lag,
        "minute_feed",
        [minute_row(1, 100_000)],
        [minute_row(2, 0), minute_row(3, 1)],
    )
    assert collect_tuples(
        lake.table(monitoring.INGEST_LAG).read(), "month(hour_start)", "row_count"
    ) == [(1, 2), (3, 1)]


def test_job_with_trigger_interval_stays_active_and_processes_files_in_batches(
    spark, lake
):
    staging_dir = Path(lake.location("staging"))
    staging_dir.mkdir(parents=True)
    query = monitoring.monitor_ingest_lag(
        read_staging(spark, str(staging_dir), "minute_feed", 1), lake, every="1 second"
    )
    try:
        for seq, ingested_at in enumerate([datetime(1969, 12, 31, 10), at(0)]):
            write_parquet(
                staging_dir / "_incoming",
                "minute_feed",
                [make_bar(seq, A, at(0), ingested_at=ingested_at)],
            )
            (staging_dir / "_incoming").rename(staging_dir / f"{seq}.parquet")
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_tuples(
        lake.table(monitoring.INGEST_LAG).read(), "year(hour_start)", "row_count"
    ) == [(1969, 1), (2024, 1)]
