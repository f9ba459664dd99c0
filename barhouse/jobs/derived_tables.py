"""Refresh the derived tables: resampled bars and the security master."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.analytics.resampling import (
    resample_days,
    resample_minutes,
    downsample_bars,
)
from barhouse.analytics.securities import get_latest_records
from barhouse.functions.times import bucket_end
from barhouse.lake.cursors import LogCursor
from barhouse.lake.distribution import Written
from barhouse.lake.journal import recover_interrupted_load
from barhouse.lake.layouts import (
    INSTRUMENTS,
    MINUTE_BARS,
    RESAMPLED_WIDTHS,
    period_bars,
    resampled_minute_bars,
)
from barhouse.lake.queries import read_minute_partitions
from barhouse.lake.table import Lake, Table
from barhouse.operators.lookup import broadcast_if_small
from barhouse.workspace import cached, checkpoint_with_metrics

_MINUTES_PER_DAY = 24 * 60
_PARTITION_COLUMNS = list(MINUTE_BARS.partition_by)

log = logging.getLogger(__name__)


@contextmanager
def _cache_resampled_bars(
    bars: DataFrame, lake: Lake, widths: Sequence[int]
) -> Iterator[dict[int, tuple[Table, DataFrame]]]:
    """Yield the target table and cached resampled bars for each width.

    A width that is a multiple of a smaller one is downsampled from that result, so the one-minute bars are
    usually read only once.
    """
    if min(widths) < 2:
        raise ValueError("resampled bars must be at least 2 minutes wide")
    lineage = (
        [F.expr("max(changed_in) AS changed_in")]
        if "changed_in" in bars.columns
        else []
    )
    bars_by_width: dict[int, DataFrame] = {}
    with ExitStack() as stack:
        for minutes in sorted(widths):
            base_width = max(
                (width for width in bars_by_width if minutes % width == 0), default=None
            )
            df = (
                downsample_bars(bars_by_width[base_width], minutes, *lineage)
                if base_width
                else resample_minutes(bars, minutes, *lineage)
            )
            bars_by_width[minutes] = stack.enter_context(cached(df))
        yield {
            minutes: (lake.table(resampled_minute_bars(minutes)), df)
            for minutes, df in bars_by_width.items()
        }


def write_resampled_minutes(
    bars: DataFrame, lake: Lake, widths: Sequence[int] = RESAMPLED_WIDTHS
) -> dict[int, Table]:
    """Resample complete days of one-minute ``bars`` and upsert the results into one table per width."""
    with _cache_resampled_bars(bars, lake, widths) as resampled:
        for table, df in resampled.values():
            table.merge(df, cache=False)
        return {minutes: table for minutes, (table, _) in resampled.items()}


def validate_incremental_widths(widths: Sequence[int]) -> None:
    """Raise ``ValueError`` unless every width supports incremental refresh by day."""
    if any(minutes < 2 or _MINUTES_PER_DAY % minutes for minutes in widths):
        raise ValueError("widths must be at least 2 minutes and divide a day")


def refresh_resampled_minutes(
    lake: Lake, widths: Sequence[int] = RESAMPLED_WIDTHS
) -> dict[int, Written]:
    """Incrementally refresh the resampled tables to match a full rebuild, and return write statistics per width.

    Each table has a cursor over the ingestion log. Only partitions where a later logged load inserted, updated or
    deleted a bar are rebuilt. The cursors advance last, so the next refresh catches up after a skipped or interrupted
    one. A table that was never refreshed is built in full. Call this between loads, as the minute table's writer.
    """
    validate_incremental_widths(widths)
    recover_interrupted_load(lake, MINUTE_BARS)
    cursors = [
        LogCursor(lake, MINUTE_BARS, resampled_minute_bars(minutes).name)
        for minutes in widths
    ]
    earliest_cursor = min(
        cursors, key=lambda cursor: -1 if cursor.position is None else cursor.position
    )
    write_stats = dict.fromkeys(widths, Written())
    if earliest_cursor.position is None:
        write_stats = _rebuild_partitions(lake, widths, None, may_shrink=True)
    elif not earliest_cursor.is_current:
        stale_partitions, metrics = checkpoint_with_metrics(
            _find_stale_partitions(earliest_cursor.pending(), max(widths)),
            "count(*) AS count",
            "count_if(shrank) AS shrunken",
        )
        if metrics["count"]:
            write_stats = _rebuild_partitions(
                lake,
                widths,
                broadcast_if_small(stale_partitions.drop("shrank")),
                metrics["shrunken"] > 0,
            )
    for cursor in cursors:
        cursor.advance()
    log.info(
        "refreshed resampled bars through load %d: %s",
        earliest_cursor.head,
        write_stats,
    )
    return write_stats


def _find_stale_partitions(log_entries: DataFrame, max_width: int) -> DataFrame:
    """Return the resampled partitions affected by the logged changes.

    A day's last bucket ends on the next day and is stored in that day's partition. An entry that does not
    specify which bars changed is assumed to affect any of them.
    """
    changes = log_entries.filter(
        "new_rows + replaced_rows + removed_rows IS DISTINCT FROM 0"
    )
    last_bucket_date = F.coalesce(
        bucket_end("max_time", max_width).cast("date"), F.expr("trade_date + 1")
    )
    affected = changes.withColumn(
        "trade_date", F.explode(F.array("trade_date", last_bucket_date))
    )
    return affected.groupBy(_PARTITION_COLUMNS).agg(
        F.expr("bool_or(removed_rows > 0 OR replaced_rows IS NULL) AS shrank")
    )


def _read_source_minutes(
    lake: Lake, stale_partitions: DataFrame, max_width: int
) -> DataFrame:
    """Read the minute bars needed to rebuild the stale partitions, including each previous day's last bucket."""
    previous_day_partitions = stale_partitions.withColumn(
        "trade_date", F.expr("trade_date - 1")
    )
    candidate_bars = read_minute_partitions(
        lake, stale_partitions.union(previous_day_partitions)
    )
    flagged_bars = candidate_bars.join(
        stale_partitions.withColumn("is_own", F.lit(True)), _PARTITION_COLUMNS, "left"
    )
    return flagged_bars.filter(
        F.col("is_own")
        | (bucket_end("time", max_width).cast("date") > F.col("trade_date"))
    )


def _rebuild_partitions(
    lake: Lake,
    widths: Sequence[int],
    stale_partitions: DataFrame | None,
    may_shrink: bool,
) -> dict[int, Written]:
    """Rebuild each width's ``stale_partitions`` from the current minute bars, or all partitions if it is None."""
    bars = (
        read_minute_partitions(lake, None)
        if stale_partitions is None
        else _read_source_minutes(lake, stale_partitions, max(widths))
    )
    write_stats = {}
    with _cache_resampled_bars(bars, lake, widths) as resampled:
        for minutes, (table, df) in resampled.items():
            df, table_existed = table.conform(df), table.exists()
            df = (
                df
                if stale_partitions is None
                else df.join(stale_partitions, _PARTITION_COLUMNS, "left_semi")
            )
            write_stats[minutes] = table.overwrite(df, cache=False)
            if may_shrink and table_existed:
                stored_df = (
                    table.read()
                    if stale_partitions is None
                    else table.read_partitions_of(stale_partitions)
                )
                table.vacate(
                    stored_df.select(_PARTITION_COLUMNS)
                    .distinct()
                    .subtract(df.select(_PARTITION_COLUMNS).distinct())
                )
    return write_stats


def write_period_bars(
    bars: DataFrame, lake: Lake, periods: Sequence[str] = ("week", "month")
) -> dict[str, Table]:
    """Resample complete periods of daily ``bars`` and upsert the results into the weekly and monthly tables."""
    tables = {period: lake.table(period_bars(period)) for period in periods}
    with cached(bars) as bars:
        for period, table in tables.items():
            table.merge(resample_days(bars, period))
    return tables


def upsert_instruments(records: DataFrame, lake: Lake) -> Written:
    """Upsert records into the security master. A late-arriving older record never overwrites a newer one."""
    return lake.table(INSTRUMENTS).merge(
        get_latest_records(records), newest_by=["updated_at", "seq"]
    )
