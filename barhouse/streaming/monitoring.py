"""Monitor the minute feed for outages and ingestion lag."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barhouse.functions.sessions import session_open_time
from barhouse.functions.times import (
    EPOCH_SQL,
    MICROS_PER_MINUTE,
    hour_key,
    micros_between,
    seconds_between,
)
from barhouse.lake.layouts import Layout
from barhouse.lake.table import Lake
from barhouse.streaming.runner import start_stream
from barhouse.workspace import cached

FEED_ACTIVITY = Layout(
    "meta/feed_activity",
    """source string, symbol string, session timestamp_ntz, active_from timestamp_ntz,
       active_until timestamp_ntz, silent_from timestamp_ntz, arrival_date date""",
    ("source", "symbol", "active_from"),
    ("arrival_date",),
    lambda: {"arrival_date": F.expr("date(session)")},
)

SEEN_ARRIVALS = Layout(
    "meta/ingestion/seen_arrivals",
    "seq bigint, source string, hour_start timestamp_ntz, lag double, hour string",
    ("seq",),
    ("hour",),
    lambda: {"hour": hour_key("hour_start")},
)

INGEST_LAG = Layout(
    "meta/ingest_lag",
    """source string, hour_start timestamp_ntz, row_count bigint, early_rows bigint, late_rows bigint,
       max_lag_seconds double, arrival_month date""",
    ("source", "hour_start"),
    ("arrival_month",),
    lambda: {"arrival_month": F.expr("trunc(hour_start, 'MONTH')")},
)

_SOURCE_EXPR = "coalesce(source, 'unknown') AS source"
_SERIES_KEY = ("source", "symbol", "session")


def watch_for_outages(
    feed: DataFrame, lake: Lake, every: str | None = None, silent_minutes: int = 5
) -> StreamingQuery:
    """Track intervals of continuous feed activity per source, symbol and session.

    Each interval after a session's first records the preceding gap; ``read_outages`` returns these gaps.
    New intervals are merged with stored ones, so a gap can span batches and a late row can fill it.
    """
    activity_table = lake.table(FEED_ACTIVITY)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        with cached(
            activity_table.conform(_bucket_arrivals(batch, silent_minutes))
        ) as intervals:
            activity_table.overwrite(
                _merge_intervals(
                    intervals.union(activity_table.read_partitions_of(intervals)),
                    silent_minutes,
                )
            )

    arrivals = feed.filter("symbol IS NOT NULL").selectExpr(
        _SOURCE_EXPR, "symbol", "ingested_at"
    )
    return start_stream(arrivals, lake, "feed_outages", process_batch, every)


def _bucket_arrivals(arrivals: DataFrame, silent_minutes: int) -> DataFrame:
    """Return each time bucket's first and last arrival. Buckets are too short to span an outage or session boundary."""
    width = math.gcd(silent_minutes, 30) * MICROS_PER_MINUTE
    with_micros = arrivals.withColumn(
        "micros", micros_between(EPOCH_SQL, "ingested_at")
    )
    # Group arrivals exactly on a bucket boundary separately, since it may also be a session's inclusive end.
    bucket_keys = F.expr(f"micros - pmod(micros, {width})"), F.expr(
        f"pmod(micros, {width}) = 0"
    )
    intervals = with_micros.groupBy("source", "symbol", *bucket_keys).agg(
        F.expr("min(ingested_at) AS active_from"),
        F.expr("max(ingested_at) AS active_until"),
    )
    return intervals.withColumn("session", session_open_time("active_from")).filter(
        "session IS NOT NULL"
    )


def _merge_intervals(intervals: DataFrame, silent_minutes: int) -> DataFrame:
    window_spec = (
        f"PARTITION BY {', '.join(_SERIES_KEY)} ORDER BY active_from, active_until"
    )
    previous_end = f"max(active_until) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_gaps = intervals.withColumn(
        "silent_from",
        F.expr(
            f"IF(active_from > {previous_end} + INTERVAL {silent_minutes} MINUTES, {previous_end}, NULL)"
        ),
    )
    numbered = with_gaps.selectExpr(
        "*", f"count(silent_from) OVER ({window_spec}) AS stretch_no"
    )
    return numbered.groupBy(*_SERIES_KEY, "stretch_no").agg(
        F.expr("min(active_from) AS active_from"),
        F.expr("max(active_until) AS active_until"),
        F.expr("max(silent_from) AS silent_from"),
    )


def read_outages(lake: Lake) -> DataFrame:
    """Return the outages detected by ``watch_for_outages``."""
    resumed_intervals = (
        lake.table(FEED_ACTIVITY).read().filter("silent_from IS NOT NULL")
    )
    outages = resumed_intervals.selectExpr(
        "source", "symbol", "silent_from", "active_from AS silent_until"
    )
    return outages.withColumn(
        "silent_seconds", seconds_between("silent_from", "silent_until")
    )


def monitor_ingest_lag(
    feed: DataFrame, lake: Lake, every: str | None = None, late_seconds: int = 60
) -> StreamingQuery:
    """Track total, early and late row counts and the maximum lag per source and ingestion hour.

    A row may reach the stream any time after its ``ingested_at``, and more than once, so streaming state could never
    be evicted. Deduplicated arrivals are stored in the lake instead, and each batch recomputes only the affected hours.
    """
    arrivals_table = lake.table(SEEN_ARRIVALS)
    lag_table = lake.table(INGEST_LAG)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        with cached(arrivals_table.conform(batch.distinct())) as arrivals:
            arrivals_table.append_new(arrivals)
            hourly_stats = (
                arrivals_table.read_partitions_of(arrivals)
                .groupBy("source", "hour_start")
                .agg(
                    F.expr("count(*) AS row_count"),
                    F.expr("count_if(lag < 0) AS early_rows"),
                    F.expr(f"count_if(lag > {late_seconds}) AS late_rows"),
                    F.expr("max(lag) AS max_lag_seconds"),
                )
            )
        lag_table.merge(hourly_stats)

    arrival_lags = feed.filter("time IS NOT NULL").select(
        "seq",
        F.expr(_SOURCE_EXPR),
        F.expr(
            "timestampadd(HOUR, hour(ingested_at), CAST(date(ingested_at) AS TIMESTAMP_NTZ)) AS hour_start"
        ),
        seconds_between("time", "ingested_at").alias("lag"),
    )
    return start_stream(arrival_lags, lake, "arrival_counts", process_batch, every)
