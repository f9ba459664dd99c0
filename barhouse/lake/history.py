"""Compact imported minute bars into a single table of large files.

Imports land in a first tier with separate directories per archive (``archive_store``), so its file count grows as
dates times exchanges times archives. Compaction deduplicates those bars into a second tier, the history table,
which is partitioned by date and exchange only. The first tier is retained because a key removed from one archive must
fall back to any other archive that contains it.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.lake.archive_store import ArchiveStore
from barhouse.lake.comparison import RowRole, compare, with_role
from barhouse.lake.cursors import LogCursor
from barhouse.lake.journal import ChangeSummary, Journal, recover_interrupted_load
from barhouse.lake.layouts import MINUTE_BARS, MINUTE_HISTORY
from barhouse.lake.table import Lake
from barhouse.operators.sizing import filter_by_keys
from barhouse.sources.deliveries import MINUTE_FILES
from barhouse.workspace import cached, checkpointed

_PARTITION_COLUMNS = list(MINUTE_HISTORY.partition_by)

log = logging.getLogger(__name__)


def get_history_cursor(lake: Lake) -> LogCursor:
    """Return the cursor that tracks the last minute bar load applied to the history table."""
    return LogCursor(lake, MINUTE_BARS, MINUTE_HISTORY.name)


def find_stale_history_partitions(cursor: LogCursor) -> DataFrame:
    """Return the (date, exchange) partitions where imports changed the deduplicated bars since the last compaction."""
    return (
        cursor.pending()
        .filter(F.col("source") == MINUTE_FILES.load_name)
        .select(_PARTITION_COLUMNS)
        .distinct()
    )


def fold_history(
    lake: Lake, rows_per_file: int = MINUTE_HISTORY.rows_per_file, in_full: bool = False
) -> ChangeSummary:
    """Compact all pending imports into ``minute_history`` as one logged load.

    Keeps the bar from the latest delivery for each symbol and time. Reads only partitions that imports changed, and
    rewrites only those whose content differs, as sorted files of ``rows_per_file`` bars plus one for the remainder.
    The operation is idempotent, and the next run catches up after a skipped or interrupted one.

    ``in_full`` compares every partition that an archive has populated, which repairs corrupted history files.
    """
    recover_interrupted_load(lake, MINUTE_BARS)
    store = ArchiveStore(lake)
    journal = Journal(lake, MINUTE_HISTORY)
    cursor = get_history_cursor(lake)
    if (cursor.is_current and not in_full) or not store.table.exists():
        return ChangeSummary()
    in_full = in_full or cursor.position is None
    stale_df = (
        store.filled_partitions().select(_PARTITION_COLUMNS)
        if in_full
        else find_stale_history_partitions(cursor)
    )
    stale_df = checkpointed(stale_df.distinct())
    history_table = journal.table
    history_existed = journal.table.exists()
    incoming_df = MINUTE_HISTORY.typed(
        store.table.read_partitions_of(stale_df).filter("symbol IS NOT NULL")
    )
    existing_df = history_table.read_partitions_of(stale_df).filter(
        "symbol IS NOT NULL"
    )
    candidates_df = with_role(incoming_df, RowRole.NEW).union(
        with_role(existing_df, RowRole.WITHDRAWN)
    )

    with cached(
        compare(candidates_df, MINUTE_HISTORY, MINUTE_HISTORY.newest_by)
    ) as diff_df:
        bars_df = diff_df.filter("_held")
        # Writing the history invalidates the cache. Checkpoint what is needed afterwards to avoid rereading archives.
        last_times_df = checkpointed(
            bars_df.groupBy(*_PARTITION_COLUMNS, "symbol").agg(
                F.expr("max(time) AS time")
            )
        )
        with journal.load("archives", diff_df, last_times_df) as changes:
            if 0 < changes.changed_partitions < changes.partitions:
                bars_df = filter_by_keys(
                    bars_df, journal.changed_partitions(), _PARTITION_COLUMNS
                )
            if changes.changed_partitions:
                history_table.overwrite(bars_df, part_size=rows_per_file, cache=False)
            if history_existed:
                history_table.vacate(
                    stale_df.subtract(
                        last_times_df.select(_PARTITION_COLUMNS).distinct()
                    )
                )
    cursor.advance()
    log.info("folded minute archives into the history: %s", changes)
    return changes
