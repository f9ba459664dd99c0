"""Minute bars partitioned by source archive, so that a redelivered archive replaces only its own rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.errors import require_positive
from barhouse.functions.text import unique_source_id
from barhouse.lake.comparison import RowRole, mark_all_added, compare, with_role
from barhouse.lake.distribution import WriteSize, measure, count_partition_rows
from barhouse.lake.journal import Journal
from barhouse.lake.layouts import (
    ARCHIVE_PARTITIONS,
    ARCHIVED_MINUTE_BARS,
    MINUTE_HISTORY,
    VACATED_PARTITIONS,
)
from barhouse.lake.small_partitions import overwrite_many, read_many
from barhouse.lake.table import Lake
from barhouse.operators.latest import latest_per_key
from barhouse.operators.lookup import join_lookup
from barhouse.operators.sizing import semi_join
from barhouse.sources.deliveries import MINUTE_FILES
from barhouse.workspace import checkpointed, checkpoint_with_metrics

DEFAULT_PART_SIZE = 200_000

_PARTITION_COLUMNS = list(ARCHIVED_MINUTE_BARS.partition_by)
_HISTORY_PARTITION_COLUMNS = list(MINUTE_HISTORY.partition_by)


class ArchiveStore:
    """Reads and writes the ``ARCHIVED_MINUTE_BARS`` table.

    If a new delivery has no bars for a partition that the previous one populated, the same commit overwrites that
    partition with a single empty file. Its directory remains and is listed in ``VACATED_PARTITIONS``.
    """

    def __init__(self, lake: Lake, part_size: int = DEFAULT_PART_SIZE):
        require_positive(part_size=part_size)
        self.table = lake.table(ARCHIVED_MINUTE_BARS)
        self.part_size = part_size
        self._lake = lake
        self._ledger = lake.table(ARCHIVE_PARTITIONS)
        self._vacated = lake.table(VACATED_PARTITIONS)

    def read(self) -> DataFrame:
        """Read the bars of all archives. A (symbol, time) key appears once per archive that contains it.

        This may open every file. To read specific dates, pass ``table`` to the functions in ``lake.queries``.
        """
        return read_many(self.table).filter("symbol IS NOT NULL")

    def filled_partitions(self) -> DataFrame:
        """Return every partition ever populated. Uses a ledger, created if missing, to avoid listing the table."""
        if not self._ledger.exists():
            self._ledger.append(self.table.read().select(_PARTITION_COLUMNS).distinct())
        return self._ledger.read().select(_PARTITION_COLUMNS)

    def vacated_partitions(self) -> DataFrame:
        """Return the partitions that no longer contain bars, whose directories are safe to delete."""
        ever_vacated = self._vacated.read().select(_PARTITION_COLUMNS)
        repopulated = (
            self.table.read_within(ever_vacated)
            .filter("symbol IS NOT NULL")
            .select(_PARTITION_COLUMNS)
            .distinct()
        )
        return ever_vacated.join(repopulated, _PARTITION_COLUMNS, "left_anti")

    def replace(
        self,
        archives: DataFrame,
        bars: DataFrame,
        failures: DataFrame | None = None,
        counts: DataFrame | None = None,
        write_size: WriteSize | None = None,
    ) -> DataFrame:
        """Replace all rows of each ``path`` in ``archives`` with ``bars``, and return the partitions left empty.

        This is logged as a single load. The log counts bars as readers see them, deduplicated by symbol and time, so a
        key dropped from one archive counts as removed only if no other archive contains it.

        A bar's ``source`` is the ``unique_source_id`` of its path. Both inputs are read more than once. ``counts`` and
        ``write_size`` are optional precomputed results of ``count_partition_rows`` and ``measure`` for the bars.
        """
        layout = self.table.layout
        journal = Journal(self._lake, self.table.layout)
        rows = self.table.conform(bars)
        counts = (
            checkpointed(count_partition_rows(rows, layout))
            if counts is None
            else counts
        )
        affected, vacated, any_vacated = (
            counts.select(_HISTORY_PARTITION_COLUMNS),
            counts.select(_PARTITION_COLUMNS).limit(0),
            False,
        )
        candidates = [with_role(rows.drop("source"), RowRole.NEW)]
        if self.table.exists():
            sources = archives.select(unique_source_id("path").alias("source"))
            existing = semi_join(
                self.filled_partitions(), sources, ["source"]
            ).distinct()
            vacated, metrics = checkpoint_with_metrics(
                existing.join(counts, _PARTITION_COLUMNS, "left_anti"), "count(*) AS n"
            )
            affected, any_vacated = (
                affected.union(vacated.select(_HISTORY_PARTITION_COLUMNS)),
                metrics["n"] > 0,
            )
            candidates.append(self._stored_candidates(affected, sources))
        candidates += [
            sibling.keys_elsewhere(affected, MINUTE_HISTORY)
            for sibling in journal.siblings
        ]
        if len(candidates) == 1:
            diff = latest_per_key(
                mark_all_added(rows, MINUTE_HISTORY),
                MINUTE_HISTORY.key,
                MINUTE_HISTORY.newest_by,
            )
        else:
            diff = compare(
                reduce(DataFrame.unionByName, candidates),
                MINUTE_HISTORY,
                MINUTE_HISTORY.newest_by,
            )

        with journal.load(MINUTE_FILES.load_name, diff, rows, failures):
            if any_vacated:
                self._vacated.append_new(vacated)
            all_counts = counts.union(vacated.selectExpr("*", "1L"))
            if any_vacated or write_size is None:
                write_size = measure(all_counts)
            if write_size.rows:
                # Write the ledger first, so a partition is tracked even if the run crashes right after writing it.
                self._ledger.write(self._ledger.conform(counts), "append")
                rows_with_markers = rows.unionByName(vacated, allowMissingColumns=True)
                overwrite_many(
                    self.table,
                    rows_with_markers,
                    all_counts,
                    write_size,
                    self.part_size,
                )
            if any_vacated:
                self.table.blank_markers(vacated)
        return vacated

    def _stored_candidates(
        self, partitions: DataFrame, replaced_sources: DataFrame
    ) -> DataFrame:
        """Read stored bars for the given dates and exchanges, tagging those of replaced archives as ``WITHDRAWN``."""
        stored = self.table.read_within(partitions).filter("symbol IS NOT NULL")
        tagged = join_lookup(
            stored,
            with_role(replaced_sources, RowRole.WITHDRAWN),
            ["source"],
            "left",
            is_stored=True,
        )
        return tagged.withColumn(
            "_role", F.expr(f"ifnull(_role, {RowRole.STORED})")
        ).drop("source")
