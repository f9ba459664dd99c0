"""Write-ahead journal that records loads in the ingestion log, even when they are interrupted.

A load first persists its intent: the changes planned for each partition. It then writes the data, advances the
watermarks, copies the intent to the log, and commits. After a crash, the table's next load finds the uncommitted
intent, uses content digests to detect which partitions were written, and logs only those. Each change is therefore
logged exactly once, and a partition's added keys minus its removed keys always equal its stored keys.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import BAR_KEY, MEASURES
from barhouse.functions.numbers import finite_sql
from barhouse.functions.times import EXCHANGE_ZONE
from barhouse.lake.bookkeeping import advance_watermarks
from barhouse.lake.compaction import get_partition_sizes
from barhouse.lake.comparison import (
    RowRole,
    mark_all_added,
    compare,
    summarize_partition_changes,
    with_role,
)
from barhouse.lake.distribution import (
    LARGE_PARTITION_ROWS,
    WriteSize,
    Written,
    repartition_for_write,
    measure,
)
from barhouse.lake.layouts import (
    ARCHIVED_MINUTE_BARS,
    INGESTION_LOG,
    LOAD_INTENTS,
    MINUTE_HISTORY,
    Layout,
)
from barhouse.lake.state import StateFile
from barhouse.lake.table import Lake, Table
from barhouse.workspace import (
    cached,
    checkpointed,
    checkpoint_with_metrics,
    observe_metrics,
)

_TOTAL_EXPRS = (
    "zeroifnull(sum(row_count)) AS keys_brought",
    "count_if(row_count > 0) AS partitions_brought",
    "count(*) AS partitions",
    "count_if(changed) AS changed_partitions",
    "zeroifnull(sum(new_rows)) AS added",
    "zeroifnull(sum(replaced_rows)) AS replaced",
    "zeroifnull(sum(removed_rows)) AS removed",
    "zeroifnull(max(stored_rows)) AS largest_partition",
    "string(max(IF(row_count > 0, max_time, NULL))) AS last_time",
)

# Preserve a bar's `changed_in` as long as its finite measures are unchanged.
_FINITE_MEASURES_SQL = f"struct({', '.join(map(finite_sql, MEASURES))})"
_CHANGED_IN_SQL = f"""IF(max(IF(_role = {RowRole.STORED}, {_FINITE_MEASURES_SQL}, NULL)) OVER {{key}} = {_FINITE_MEASURES_SQL},
                     max(IF(_role = {RowRole.STORED}, changed_in, NULL)) OVER {{key}}, changed_in)"""

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChangeSummary:
    """Aggregate metrics for one load. ``partitions`` counts all compared partitions, whether or not they changed."""

    keys_brought: int = 0
    partitions_brought: int = 0
    partitions: int = 0
    changed_partitions: int = 0
    added: int = 0
    replaced: int = 0
    removed: int = 0
    largest_partition: int = 0
    last_time: str | None = None

    @property
    def brought(self) -> Written:
        return Written(self.keys_brought, self.partitions_brought)


def _get_state_file(lake: Lake, table_name: str) -> StateFile:
    return StateFile(
        lake.spark, lake.location(f"meta/ingestion/journal/{table_name}.json")
    )


def last_load_no(lake: Lake, table_name: str) -> int:
    """Return the number of the table's last fully logged load, or 0 if there is none."""
    if state := _get_state_file(lake, table_name).read():
        return state["last_load_no"]
    if table_name not in (log_table := lake.table(INGESTION_LOG)).leading_values():
        return 0
    return (
        log_table.read()
        .filter(F.col("table_name") == table_name)
        .selectExpr("zeroifnull(max(load_no))")
        .first()[0]
    )


def _get_comparison_layout(table: Table) -> Layout:
    """Return the layout in which the table has one bar per key. Archives can overlap, so they use the history layout."""
    return MINUTE_HISTORY if table.layout is ARCHIVED_MINUTE_BARS else table.layout


def compute_partition_digests(
    table: Table, siblings: Sequence[Table], partitions: DataFrame | None = None
) -> DataFrame:
    """Scan ``partitions`` (all by default) and return their ``partition_key``, ``found_digest`` and ``found_rows``.

    These match the logged ``digest`` and ``stored_rows`` if the partition's latest change was logged.
    """
    layout = _get_comparison_layout(table)

    def read_candidates(source_table: Table, role: RowRole) -> DataFrame:
        df = (
            source_table.read()
            if partitions is None
            else source_table.read_partitions_of(partitions)
        )
        df = df.select(*layout.sort_order) if role is RowRole.ELSEWHERE else df
        return with_role(layout.typed(df.filter("symbol IS NOT NULL")), role)

    sibling_dfs = (read_candidates(sibling, RowRole.ELSEWHERE) for sibling in siblings)
    diff_df = compare(
        reduce(DataFrame.union, sibling_dfs, read_candidates(table, RowRole.STORED)),
        layout,
        layout.newest_by,
    )
    summary_df = summarize_partition_changes(diff_df, layout)
    return summary_df.selectExpr(
        "partition_key", "digest AS found_digest", "stored_rows AS found_rows"
    )


class Journal:
    """Journal for a bar table's next load. Opening it recovers any interrupted load, so only the writer may open it.

    ``load_no`` is a per-table sequence number that advances only for loads that change data.
    """

    def __init__(self, lake: Lake, layout: Layout):
        self._lake = lake
        self._name = layout.name
        self._state = _get_state_file(lake, layout.name)
        self._log = lake.table(INGESTION_LOG)
        self._intents = lake.table(LOAD_INTENTS)
        self.load_no = last_load_no(lake, layout.name) + 1
        if partition_by := self._state.read().get("writing"):
            self._settle(lake.bar_table(layout.name, tuple(partition_by)))
            self._state.write(last_load_no=self.load_no)
            self.load_no += 1
        self.table = lake.table(layout)
        self.table.recover()
        self.siblings = self._siblings_of(self.table)

    def merge(
        self,
        source: str,
        bars: DataFrame,
        failures: DataFrame | None = None,
        *,
        newest_by: Sequence[str] = (),
        carried: Mapping[str, str] | None = None,
        counts: DataFrame | None = None,
        cache: bool = True,
    ) -> ChangeSummary:
        """Upsert like ``Table.merge``, as a logged ``load``. Any ``changed_in`` column gets ``load_no`` on changed bars."""
        table, layout = self.table, self.table.layout
        if "changed_in" in layout.columns:
            bars = bars.withColumn("changed_in", F.lit(self.load_no))
            carried = {"changed_in": _CHANGED_IN_SQL, **(carried or {})}
        with (cached if cache else nullcontext)(table.conform(bars)) as incoming_df:
            if newest_by or self.siblings or table.exists():
                with (
                    table.revision(
                        incoming_df, newest_by, carried, counts, self.siblings
                    ) as (diff_df, size),
                    self.load(
                        source,
                        diff_df,
                        _get_watermark_rows(incoming_df, diff_df, size),
                        failures,
                    ) as changes,
                ):
                    if changes.changed_partitions:
                        all_changed = changes.changed_partitions == changes.partitions
                        table.write_revision(
                            diff_df, None if all_changed else self.changed_partitions()
                        )
            else:
                with self.load(
                    source, mark_all_added(incoming_df, layout), incoming_df, failures
                ) as changes:
                    if changes.added:
                        size = WriteSize(
                            changes.added,
                            changes.partitions,
                            changes.largest_partition,
                            changes.brought,
                        )
                        if size.largest_partition >= LARGE_PARTITION_ROWS:
                            size = measure(
                                self.changed_partitions().selectExpr(
                                    *layout.partition_by, "new_rows count"
                                )
                            )
                        table.write(
                            repartition_for_write(incoming_df, layout, size),
                            "overwrite",
                        )
        return changes

    @contextmanager
    def load(
        self,
        source: str,
        diff_df: DataFrame,
        bars: DataFrame,
        failures: DataFrame | None = None,
    ) -> Iterator[ChangeSummary]:
        """Journal a load of ``bars``. The ``with`` block must apply ``diff_df`` to the table.

        If anything changes, one entry is logged per compared partition. A no-op load, such as an immediate rerun,
        logs none. Each distinct (source, error_message) in ``failures`` is logged once, under the partition key
        ``rejected``. Metrics are observed while the intent is written, so they need no extra Spark job.
        """
        entries_df, observation = observe_metrics(
            summarize_partition_changes(diff_df, _get_comparison_layout(self.table)),
            *_TOTAL_EXPRS,
        )
        audit_cols = self._stamps() | {
            "source": F.lit(source),
            "status": F.lit("started"),
        }
        self._intents.write(
            self._intents.conform(entries_df.withColumns(audit_cols)), "overwrite"
        )
        changes = ChangeSummary(**observation.get)
        if changes.changed_partitions:
            self._state.write(
                last_load_no=self.load_no - 1, writing=self.table.layout.partition_by
            )
        yield changes

        failure_dfs = [] if failures is None else [self._unlogged(failures)]
        if changes.changed_partitions:
            self._append(
                self._finished(self.table, self._intent(), bars, changes.last_time),
                *failure_dfs,
            )
            self._state.write(last_load_no=self.load_no)
        elif failure_dfs:
            self._append(*failure_dfs)

    def record(self, entries_df: DataFrame) -> None:
        """Log changes that have already been written, under this load's number.

        The number is reserved first, so a crash can leave a load without entries but never a duplicate load number.
        """
        self._state.write(last_load_no=self.load_no)
        self._append(entries_df.withColumns(self._stamps() | {"status": F.lit("ok")}))

    def changed_partitions(self) -> DataFrame:
        """Return the partitions this load changes, with their intent entries. Valid until the table's next load."""
        return (
            self._intent()
            .filter("changed")
            .withColumns(_get_comparison_layout(self.table).partition_values())
        )

    def _siblings_of(self, table: Table) -> list[Table]:
        return [
            other
            for other in self._lake.tables_named(self._name)
            if other.location != table.location
        ]

    def _stamps(self) -> dict[str, Column]:
        now = F.lit(str(datetime.now(EXCHANGE_ZONE).replace(tzinfo=None))).cast(
            "timestamp_ntz"
        )
        return {
            "load_no": F.lit(self.load_no),
            "table_name": F.lit(self._name),
            "ingested_at": now,
        }

    def _own(self, log_table: Table) -> DataFrame:
        return log_table.read({"table_name": [self._name]}).filter(
            F.col("table_name") == self._name
        )

    def _intent(self) -> DataFrame:
        return self._own(self._intents).filter(f"load_no = {self.load_no}")

    def _unlogged(self, failures: DataFrame) -> DataFrame:
        entries_df = failures.fillna("unknown", "source").selectExpr(
            "*",
            "xxhash64(source, error_message) AS digest",
            "'rejected' AS partition_key",
            "'failed' AS status",
        )
        if self._log.exists():
            entries_df = entries_df.join(
                self._own(self._log).filter("status = 'failed'"), "digest", "left_anti"
            )
        return entries_df.withColumns(self._stamps() | {"row_count": F.lit(0)})

    def _finished(
        self,
        table: Table,
        entries_df: DataFrame,
        bars: DataFrame,
        last_time: str | None,
    ) -> DataFrame:
        """Advance the watermarks for ``bars`` and return the log entries with post-write metadata added."""
        ingested_df = bars.select(
            *BAR_KEY, self._stamps()["ingested_at"].alias("ingested_at")
        )
        watermark = advance_watermarks(self._lake, self._name, ingested_df, last_time)
        if table.layout is MINUTE_HISTORY:
            sizes_df = get_partition_sizes(
                table, entries_df.withColumns(table.layout.partition_values())
            )
            file_counts_df = sizes_df.select(
                table.layout.partition_folder().alias("partition_key"), "files"
            )
            entries_df = entries_df.drop("files").join(
                file_counts_df, "partition_key", "left"
            )
        return entries_df.withColumns(
            {"status": F.lit("ok"), "watermark": F.lit(watermark)}
        )

    def _append(self, *entry_dfs: DataFrame) -> None:
        self._log.write(
            reduce(DataFrame.union, map(self._log.conform, entry_dfs)), "append"
        )

    def _settle(self, table: Table) -> None:
        """Log the changes that an interrupted load wrote. A partially written partition is logged by its net change."""
        layout = _get_comparison_layout(table)
        intent_df = self._intent()
        log.warning(
            "load %d of %s was interrupted; logging what it wrote",
            self.load_no,
            table.location,
        )
        partitions_df = intent_df.withColumns(layout.partition_values()).select(
            *layout.partition_by
        )
        stored_df = table.read_partitions_of(partitions_df).filter("symbol IS NOT NULL")
        digests_df = compute_partition_digests(
            table, self._siblings_of(table), partitions_df
        )
        entries_df, metrics = checkpoint_with_metrics(
            intent_df.join(digests_df, "partition_key", "left").fillna(
                0, ["found_digest", "found_rows"]
            ),
            "count_if(found_digest <> digest) AS unfinished",
        )
        if metrics["unfinished"]:
            entries_df = entries_df.filter("found_digest <> old_digest").withColumns(
                _partial_load_metrics()
            )
        logged_df = self._own(self._log).filter(
            f"load_no = {self.load_no} AND status = 'ok'"
        )
        entries_df = checkpointed(
            entries_df.join(logged_df, "partition_key", "left_anti")
        )
        if not entries_df.isEmpty():
            last_time = stored_df.selectExpr(
                "string(CAST(max(time) AS TIMESTAMP_NTZ))"
            ).first()[0]
            self._append(self._finished(table, entries_df, stored_df, last_time))


def _get_watermark_rows(
    incoming_df: DataFrame, diff_df: DataFrame, size: WriteSize
) -> DataFrame:
    """Return ``incoming_df`` if it is small or cached, otherwise just each symbol's latest time to avoid a rescan.

    The latest times are checkpointed from the cached diff now, because writing the table invalidates that cache.
    """
    if size.new.rows < LARGE_PARTITION_ROWS or incoming_df.is_cached:
        return incoming_df
    return checkpointed(
        diff_df.filter("_brought").groupBy("symbol").agg(F.expr("max(time) AS time"))
    )


def _partial_load_metrics() -> dict[str, Column]:
    """Return log column overrides for a partially written load. Incoming keys are left for the rerun to count."""
    row_delta_sql = "found_rows - (stored_rows - new_rows + removed_rows)"
    overrides = {
        "row_count": "0",
        "new_rows": f"IF(found_digest = digest, new_rows, greatest({row_delta_sql}, 0))",
        "replaced_rows": "IF(found_digest = digest, replaced_rows, NULL)",
        "removed_rows": f"IF(found_digest = digest, removed_rows, greatest(-({row_delta_sql}), 0))",
        "stored_rows": "found_rows",
        "digest": "found_digest",
        "error_message": "'the load was interrupted'",
    }
    return {name: F.expr(sql) for name, sql in overrides.items()}


def recover_interrupted_load(lake: Lake, layout: Layout) -> None:
    """Reconcile the ingestion log with a table's data if its last load was interrupted."""
    Journal(lake, layout)


def merge_and_log(
    lake: Lake,
    layout: Layout,
    source: str,
    bars: DataFrame,
    failures: DataFrame | None = None,
    **options,
) -> Written:
    """Upsert bars into a table as one logged load. ``options`` are passed to ``Journal.merge``."""
    return Journal(lake, layout).merge(source, bars, failures, **options).brought
