"""Plans that run the streaming jobs against a staged table.

Unless a plan says otherwise, the table is written to the staging directory in two batches. The job runs to completion
after each batch, so the second run must recover its state from the checkpoint and the lake alone.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barhouse import storage
from barhouse.functions.bars import MEASURES
from barhouse.jobs.reply_loads import land_replies
from barhouse.lake.archive_store import ArchiveStore
from barhouse.lake.bookkeeping import summarize_bars
from barhouse.lake.layouts import DAILY_BARS, MINUTE_BARS
from barhouse.lake.state import STREAMED_DAILY_WATERMARK, Watermark
from barhouse.lake.table import Lake
from barhouse.plans import inputs
from barhouse.plans import sql_fragments as sql
from barhouse.sources.tables import read_table
from barhouse.streaming import close_of_day, live_views, monitoring, publishing
from barhouse.streaming.runner import read_staging

StreamJob = Callable[[DataFrame, Lake], StreamingQuery]

ARRIVAL_ORDER = {
    "minute_feed": "ingested_at",
    "market_replies": "reply_id",
    "tick_replies": "reply_id",
    "minute_archives": "file_id",
}


def _run_stream_job(
    spark: SparkSession, data_dir: str, table: str, job: StreamJob
) -> Lake:
    lake = Lake.empty(spark)
    staging_dir = lake.location(f"staging/{table}")
    for batch in inputs.in_two_loads(
        read_table(spark, data_dir, table), ARRIVAL_ORDER[table]
    ):
        batch.write.parquet(staging_dir, "append")
        job(read_staging(spark, staging_dir, table), lake).awaitTermination()
    return lake


def publish_staged_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full minute feed and return the resulting minute table."""
    bars = (
        _run_stream_job(spark, data_dir, "minute_feed", publishing.publish_minutes)
        .table(MINUTE_BARS)
        .read()
    )
    key_columns = ("symbol", "exchange", "time", "trade_date", "bar_minute_key")
    return bars.select(
        *key_columns, "seq", *MEASURES, "trade_count", "source", "ingested_at"
    )


PUBLISH_STAGED_MINUTES_SQL = f"""
SELECT symbol, exchange, time, time::DATE AS trade_date, strftime(time, '%Y%m%d%H%M') AS bar_minute_key, seq,
       {sql.MEASURE_COLUMNS}, trade_count, source, ingested_at
FROM {sql.MINUTES}"""


def stream_close_of_day(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (
        datetime(2023, 12, 28, 10, 30),
        datetime(2024, 1, 4, 13, 45),
    ),
    cut_off: time = close_of_day.DEFAULT_CUT_OFF,
) -> DataFrame:
    """Stream the minute feed, publishing after market close, and report how each day was published.

    The feed is staged in arrival order, in batches split mid-session at ``cuts``. The query keeps running through all
    but the last batch. It is then stopped and restarted from its checkpoint.
    """
    lake = Lake.empty(spark)
    feed = read_table(spark, data_dir, "minute_feed")
    staging_dir = lake.location("staging/minute_feed")
    batches = inputs.split_into_loads(feed, "ingested_at", cuts)

    def stage_batch(batch_index: int) -> None:
        """Stage a batch's files atomically, since a running stream could otherwise read them in any order."""
        batches[batch_index].write.parquet(
            temp_dir := lake.location(f"incoming/load-{batch_index}")
        )
        storage.move(spark, temp_dir, f"{staging_dir}/load-{batch_index}")

    stage_batch(0)
    feed_stream = read_staging(spark, f"{staging_dir}/*", "minute_feed")
    query = close_of_day.publish_after_close(
        feed_stream, lake, "200 milliseconds", cut_off
    )
    try:
        query.processAllAvailable()
        for batch_index in range(1, len(cuts)):
            stage_batch(batch_index)
            query.processAllAvailable()
    finally:
        query.stop()
    stage_batch(len(cuts))
    close_of_day.publish_after_close(
        feed_stream, lake, cut_off=cut_off
    ).awaitTermination()
    return close_of_day.build_closing_report(feed, lake, cut_off)


def stream_daily_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all service replies through the raw layer and return the daily table with its watermark."""
    lake = Lake.empty(spark)
    for batch in inputs.in_two_loads(
        read_table(spark, data_dir, "market_replies"), ARRIVAL_ORDER["market_replies"]
    ):
        land_replies(batch, lake)
        publishing.publish_raw_daily(lake).awaitTermination()
    watermark = Watermark(spark, lake.location(STREAMED_DAILY_WATERMARK)).read()
    bars = lake.table(DAILY_BARS).read()
    output_bars = bars.selectExpr(
        "symbol", "exchange", "time", *MEASURES, "reply_id", "sightings AS reply_count"
    )
    return output_bars.withColumn("watermark", F.lit(watermark).cast("date"))


def stream_minute_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all delivered archives into the minute table and summarize the stored bars per archive."""
    lake = _run_stream_job(
        spark, data_dir, "minute_archives", publishing.publish_minute_archives
    )
    return summarize_bars(
        ArchiveStore(lake).read(), ["path", "trade_date", "exchange", "file_id"]
    )


def stream_five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the minute feed and return the final state of the live five-minute bars."""
    lake = _run_stream_job(
        spark, data_dir, "minute_feed", live_views.maintain_five_minute_bars
    )
    return lake.table(live_views.LIVE_FIVE_MINUTE_BARS).read().drop("hour")


_TIMELY_SQL = sql.placeable(
    "(FROM minute_feed WHERE ingested_at <= time + INTERVAL 10 MINUTE)"
)

STREAM_FIVE_MINUTE_BARS_SQL = f"""
SELECT symbol, bucket AS time, {sql.BAR_AGGREGATES}, count(*) AS bar_count
FROM (SELECT *, {sql.bucket_end_sql(5)} AS bucket FROM {sql.finite(sql.latest_versions_sql(_TIMELY_SQL))})
GROUP BY symbol, bucket"""


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all quote payloads and return the table of latest quotes."""
    lake = _run_stream_job(
        spark, data_dir, "tick_replies", live_views.maintain_quote_board
    )
    return lake.table(live_views.QUOTE_BOARD).read().drop("market")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the minute feed and return alerts for price moves relative to the previous daily close."""
    previous_closes = live_views.previous_closes(inputs.daily_bars(spark, data_dir))
    lake = _run_stream_job(
        spark,
        data_dir,
        "minute_feed",
        lambda feed, lake: live_views.raise_price_alerts(feed, previous_closes, lake),
    )
    return lake.table(live_views.PRICE_ALERTS).read()


STREAM_PRICE_ALERTS_SQL = f"""
SELECT m.symbol, m.time::DATE AS trade_date,
       CASE WHEN m.close / d.close > 1.02 THEN 'up' WHEN m.close / d.close < 0.98 THEN 'down' END AS direction,
       m.seq, m.time, m.close, d.close AS reference_close
FROM (FROM {sql.finite("minute_feed")} WHERE close > 0 AND time IS NOT NULL) AS m
ASOF JOIN (FROM {sql.FINITE_DAILY} WHERE close > 0) AS d ON m.symbol = d.symbol AND m.time::DATE > d.time
WHERE direction IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY m.symbol, trade_date, direction ORDER BY m.seq) = 1"""


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed outages longer than five minutes within a trading session, per source and symbol."""
    return monitoring.read_outages(
        _run_stream_job(spark, data_dir, "minute_feed", monitoring.watch_for_outages)
    )


STREAM_FEED_OUTAGES_SQL = """
WITH arrivals AS (
    SELECT DISTINCT coalesce(source, 'unknown') AS source, symbol, ingested_at FROM minute_feed
    WHERE symbol IS NOT NULL),
pairs AS (
    SELECT source, symbol, ingested_at AS silent_from,
           lead(ingested_at) OVER (PARTITION BY source, symbol ORDER BY ingested_at) AS silent_until
    FROM arrivals)
SELECT *, date_diff('microsecond', silent_from, silent_until) / 1e6 AS silent_seconds FROM pairs
WHERE silent_seconds > 300 AND silent_from::DATE = silent_until::DATE
  AND (silent_from::TIME >= '09:30' AND silent_until::TIME <= '11:30'
       OR silent_from::TIME >= '13:00' AND silent_until::TIME <= '15:00')"""


def stream_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report minute bar counts and ingestion lag per source and hour."""
    lake = _run_stream_job(
        spark, data_dir, "minute_feed", monitoring.monitor_ingest_lag
    )
    return lake.table(monitoring.INGEST_LAG).read().drop("arrival_month")


STREAM_INGEST_LAG_SQL = """
SELECT coalesce(source, 'unknown') AS source, date_trunc('hour', ingested_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (delay < 0) AS early_rows, count(*) FILTER (delay > 60) AS late_rows,
       max(delay) AS max_lag_seconds
FROM (SELECT DISTINCT seq, source, ingested_at, date_diff('microsecond', time, ingested_at) / 1e6 AS delay
      FROM minute_feed WHERE time IS NOT NULL)
GROUP BY ALL"""
