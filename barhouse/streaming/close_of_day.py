"""Publish a continuous stream of minute bars once per trading day, after the close.

Merging every batch into the minute table would rewrite the current day on each trigger. Instead, rows for open days are
appended to a buffer table. A day closes when the maximum ``ingested_at`` seen so far reaches its cut-off, and its
buffered rows are then published in a single write. Rows that arrive after that are merged immediately. Rows are
buffered in a table rather than in Spark's state store, where a single task would have to process an entire day.

Every step is idempotent: a batch overwrites its own buffer partitions, merging already published rows is a no-op, and
the last closed day is saved last. As a result, neither a restart nor a replayed batch republishes a day.
"""

import logging
from collections.abc import Sequence
from datetime import date, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barhouse.functions.bars import BAR_KEY
from barhouse.functions.numbers import finite
from barhouse.jobs.derived_tables import (
    refresh_resampled_minutes,
    validate_incremental_widths,
)
from barhouse.jobs.feed_merge import publish_feed
from barhouse.lake.layouts import (
    BUFFERED_MINUTES,
    INGESTION_LOG,
    MINUTE_BARS,
    UNPUBLISHED_MINUTES,
)
from barhouse.lake.state import StateFile
from barhouse.lake.table import Lake
from barhouse.operators.feeds import has_partition_keys
from barhouse.streaming.runner import start_stream

DEFAULT_CUT_OFF = time(15, 30)

_JOB = "close_of_day"
_PARTITION_COLUMNS = list(MINUTE_BARS.partition_by)

log = logging.getLogger(__name__)


def _get_state_file(lake: Lake) -> StateFile:
    return StateFile(lake.spark, lake.location(f"meta/ingestion/{_JOB}.json"))


def get_last_closed_day(lake: Lake) -> date:
    """Return the latest date whose cut-off the stream has reached, or ``date.min`` if it has never run."""
    return date.fromisoformat(
        _get_state_file(lake).read().get("closed_through", str(date.min))
    )


def _closed_on_arrival_sql(cut_off: time) -> str:
    """Build a SQL expression for the latest date whose cut-off is at or before a row's ``ingested_at``."""
    return f"date(ingested_at - INTERVAL '{cut_off}' HOUR TO SECOND)"


def publish_after_close(
    staged: DataFrame,
    lake: Lake,
    every: str | None = None,
    cut_off: time = DEFAULT_CUT_OFF,
    widths: Sequence[int] = (),
) -> StreamingQuery:
    """Buffer each date's rows and publish them once any row is ingested at or after that date's ``cut_off``.

    After that, late rows are upserted, keeping the highest ``seq`` per bar and rewriting only the affected partitions.
    Rows missing a time or exchange are counted and written to an error table, but can still trigger a day's close.

    The resampled bar tables for ``widths`` (in minutes) are refreshed after each write. No other job may refresh them
    while the stream is running, because it is the minute table's single writer.
    """
    validate_incremental_widths(widths)
    buffer_table = lake.table(BUFFERED_MINUTES)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        prev_closed = get_last_closed_day(lake)
        closed_sql = f"least(greatest(max({_closed_on_arrival_sql(cut_off)}), DATE '{prev_closed}'), DATE '{date.max}')"
        bars = batch.withColumn(
            "trade_date", F.when(has_partition_keys(), F.expr("date(time)"))
        )
        last_closed, has_closed_rows, has_open_rows, rejected_count = bars.selectExpr(
            closed_sql,
            f"min(trade_date) <= {closed_sql}",
            f"max(trade_date) > {closed_sql}",
            "count_if(trade_date IS NULL)",
        ).first()
        if rejected_count:
            lake.table(UNPUBLISHED_MINUTES).append_new(
                batch.filter(~has_partition_keys()).distinct()
            )
        if has_open_rows:
            pending_bars = buffer_table.conform(
                bars.filter(f"trade_date > DATE '{last_closed}'").withColumn(
                    "batch_no", F.lit(batch_no)
                )
            )
            buffer_table.write(
                pending_bars.hint("rebalance", "trade_date"), "overwrite"
            )

        ready_bars = bars.filter(f"trade_date <= DATE '{last_closed}'").drop(
            "trade_date"
        )
        if days_to_flush := [
            day
            for day in buffer_table.leading_values()
            if str(prev_closed) < day <= str(last_closed)
        ]:
            ready_bars = ready_bars.unionByName(
                buffer_table.read({"trade_date": days_to_flush}).select(
                    ready_bars.columns
                )
            )
        write_result = (
            publish_feed(ready_bars, lake, MINUTE_BARS)
            if has_closed_rows or days_to_flush
            else None
        )
        if widths and (has_closed_rows or days_to_flush):
            refresh_resampled_minutes(lake, widths)
        _get_state_file(lake).write(closed_through=str(last_closed))
        log.info(
            "batch %d: closed through %s, published %s; %d rows can't be",
            batch_no,
            last_closed,
            write_result,
            rejected_count,
        )

    return start_stream(staged, lake, _JOB, process_batch, every)


def build_closing_report(
    staged: DataFrame, lake: Lake, cut_off: time = DEFAULT_CUT_OFF
) -> DataFrame:
    """Report timeliness and publication metrics for each trade_date and exchange in ``staged``.

    A row is late if it was ingested at or after its date's cut-off. ``timely_bars`` have only on-time rows,
    ``late_bars`` only late rows, and ``revised_bars`` both. ``published_bars`` and ``volume`` (the sum of finite
    values) come from the minute table. ``writes`` is the partition's write count from the ingestion log.
    """
    is_late = f"date(time) <= {_closed_on_arrival_sql(cut_off)}"
    derived_columns = MINUTE_BARS.derived()
    bars = staged.filter(has_partition_keys()).groupBy(*BAR_KEY)
    bars = bars.agg(
        F.expr(f"bool_or({is_late}) AS any_late"),
        F.expr(f"every({is_late}) AS all_late"),
    )
    arrivals = bars.groupBy(
        *(derived_columns[name].alias(name) for name in _PARTITION_COLUMNS)
    ).agg(
        F.expr("count_if(NOT any_late) AS timely_bars"),
        F.expr("count_if(all_late) AS late_bars"),
        F.expr("count_if(any_late AND NOT all_late) AS revised_bars"),
    )
    published = lake.table(MINUTE_BARS).read().groupBy(_PARTITION_COLUMNS)
    published = published.agg(
        F.count("*").alias("published_bars"), F.sum(finite("volume")).alias("volume")
    )
    log_entries = (
        lake.table(INGESTION_LOG)
        .read()
        .filter(f"table_name = '{MINUTE_BARS.name}' AND source = 'staged'")
    )
    writes = log_entries.withColumns(MINUTE_BARS.partition_values()).groupBy(
        _PARTITION_COLUMNS
    )
    writes = writes.agg(F.expr("count_if(changed) AS writes"))
    return (
        arrivals.join(published, _PARTITION_COLUMNS, "left")
        .join(writes, _PARTITION_COLUMNS, "left")
        .selectExpr(
            *_PARTITION_COLUMNS,
            f"trade_date <= DATE '{get_last_closed_day(lake)}' AS closed",
            *arrivals.columns[len(_PARTITION_COLUMNS) :],
            "zeroifnull(published_bars) AS published_bars",
            "volume",
            "zeroifnull(writes) AS writes",
        )
    )
