"""Import a directory tree of minute archives, skipping those already recorded in the manifest."""

import logging
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.errors import require_positive
from barhouse.functions.symbols import exchange_of
from barhouse.functions.text import unique_source_id
from barhouse.jobs.file_import import get_archive_failures, quarantine, require_files
from barhouse.lake.archive_store import DEFAULT_PART_SIZE, ArchiveStore
from barhouse.lake.distribution import WriteSize, Written
from barhouse.lake.history import fold_history
from barhouse.lake.journal import ChangeSummary
from barhouse.lake.state import MINUTE_MANIFEST, Manifest
from barhouse.lake.table import Lake
from barhouse.operators.lookup import checkpoint_for_joins
from barhouse.operators.ordering import with_position
from barhouse.operators.sizing import filter_by_keys
from barhouse.sources.deliveries import MINUTE_FILES, read_folder
from barhouse.sources.records import read_deduplicated_minutes, valid_records
from barhouse.workspace import cached, checkpoint_with_metrics

FIRST_COMMIT_ARCHIVES = 1000
_COMMIT_GROWTH = 4

_TOTALS = {
    "imported": "count_if(action = 'imported')",
    "skipped": "count_if(action = 'skipped')",
    "unreadable": "count_if(action = 'failed')",
    "invalid_records": "sum(invalid_records)",
    "rows_scanned": "sum(rows_parsed)",
    "rows_written": "sum(rows_written)",
    "files_written": "sum(part_files)",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MinuteImportReport:
    """Metrics for a minute import. ``archives`` holds the ``action`` and counts for each file.

    ``vacated`` lists the partitions where changed archives no longer have rows. ``history`` summarizes the run's
    changes to the minute history, if ``keep_history`` was set.
    """

    archives: DataFrame = field(repr=False)
    imported: int
    skipped: int
    unreadable: int
    invalid_records: int
    rows_scanned: int
    rows_written: int
    files_written: int
    vacated: DataFrame = field(repr=False)
    history: ChangeSummary | None = None


def import_minute_folder(
    spark: SparkSession,
    input_dir: str,
    lake_root: str,
    *,
    part_size: int = DEFAULT_PART_SIZE,
    manifest_location: str | None = None,
    archives_per_commit: int | None = None,
    strict: bool = False,
    keep_history: bool = False,
) -> MinuteImportReport:
    """Recursively import the new and changed ZIP archives under ``input_dir``.

    The commit batch size grows with the lake unless ``archives_per_commit`` is set. See ``import_minute_files``.
    """
    return import_minute_files(
        read_folder(spark, input_dir, MINUTE_FILES),
        Lake(spark, lake_root),
        part_size=part_size,
        manifest_location=manifest_location,
        archives_per_commit=archives_per_commit,
        growing_commits=True,
        strict=strict,
        keep_history=keep_history,
    )


def import_minute_files(
    files: DataFrame,
    lake: Lake,
    *,
    part_size: int = DEFAULT_PART_SIZE,
    manifest_location: str | None = None,
    archives_per_commit: int | None = None,
    growing_commits: bool = False,
    strict: bool = False,
    keep_history: bool = False,
) -> MinuteImportReport:
    """Import each archive whose path, size and modification time do not match a manifest entry.

    An archive's bars replace all of its previously imported bars, in sorted files of at most ``part_size`` rows.
    The manifest is updated after the write, so restarting an interrupted run repeats only the unfinished commit.
    An unreadable archive leaves its bars unchanged, is recorded in the error table, and is retried on the next run.

    By default the run is a single commit; two options split it into batches. ``archives_per_commit`` bounds the work
    repeated on restart, but takes quadratic time if archives overlap in dates, because each commit reads the stored
    bars for the days it touches. If it is unset, ``growing_commits`` starts small and quadruples the number of imported
    archives with each commit, so the data reread from earlier commits totals at most a third of the input.

    With ``keep_history``, the run ends by applying its changes, and any left by an interrupted run, to the minute history.
    """
    store = ArchiveStore(lake, part_size)
    manifest = Manifest(lake.spark, manifest_location or lake.location(MINUTE_MANIFEST))
    has_manifest = manifest.exists()
    listing, file_counts = checkpoint_with_metrics(
        manifest.check(files), "count(*) AS files", "count_if(recorded) AS done"
    )
    if not file_counts["files"]:
        require_files(listing, MINUTE_FILES)

    reports = []
    boundaries = _compute_commit_boundaries(
        file_counts["files"], file_counts["done"], archives_per_commit, growing_commits
    )
    for batch in _split_into_commits(listing, boundaries):
        pending_files = (
            _filter_pending_files(files, batch) if boundaries or has_manifest else files
        )
        with cached(read_minute_records(pending_files)) as records:
            reports.append(
                _commit_archives(batch, records, store, manifest, lake, strict)
            )
        log.info("imported minute archives: %s", reports[-1])
    archives, emptied_partitions = (
        reduce(DataFrame.union, dfs)
        for dfs in zip(*((r.archives, r.vacated) for r in reports))
    )
    totals = {
        name: sum(getattr(report, name) for report in reports) for name in _TOTALS
    }
    return MinuteImportReport(
        archives,
        **totals,
        vacated=emptied_partitions,
        history=fold_history(lake) if keep_history else None,
    )


def _filter_pending_files(files: DataFrame, listing: DataFrame) -> DataFrame:
    return filter_by_keys(files, listing.filter("NOT recorded"), ["path"])


def _commit_archives(
    listing: DataFrame,
    records: DataFrame,
    store: ArchiveStore,
    manifest: Manifest,
    lake: Lake,
    strict: bool,
) -> MinuteImportReport:
    """Commit a batch of archives: write the bars, log the load, and only then update the manifest.

    The write size and report totals are collected as metrics on the two checkpoints that the commit already needs.
    """
    archive_stats, size_metrics = checkpoint_with_metrics(
        _compute_archive_stats(records),
        "zeroifnull(sum(rows_written)) AS rows",
        "count_if(rows_written > 0) AS partitions",
        "zeroifnull(max(rows_written)) AS largest_partition",
    )
    aggregates = (f"{aggregate} AS {name}" for name, aggregate in _TOTALS.items())
    archives, totals = checkpoint_with_metrics(
        _summarize_archive_outcomes(listing, archive_stats, store.part_size),
        *aggregates,
    )
    if totals["invalid_records"] or totals["unreadable"]:
        quarantine(records, lake, strict=strict)
    imported = archives.filter("action = 'imported'")
    partition_counts = archive_stats.filter("rows_written > 0").selectExpr(
        *store.table.layout.partition_by, "rows_written AS count"
    )
    emptied_partitions = partition_counts.drop("count")
    failures = get_archive_failures(records) if totals["unreadable"] else None
    if totals["imported"] or totals["unreadable"]:
        write_size = WriteSize(
            **size_metrics,
            new=Written(size_metrics["rows"], size_metrics["partitions"]),
        )
        emptied_partitions = store.replace(
            imported, valid_records(records), failures, partition_counts, write_size
        )
    if totals["imported"]:
        manifest.record(imported)
    return MinuteImportReport(archives, **totals, vacated=emptied_partitions)


def _compute_commit_boundaries(
    archive_count: int,
    imported_count: int,
    archives_per_commit: int | None,
    growing_commits: bool,
) -> list[int]:
    """Return the end offset within the pending archives for every commit except the last."""
    if archives_per_commit is not None:
        require_positive(archives_per_commit=archives_per_commit)
        return list(
            range(
                archives_per_commit, archive_count - imported_count, archives_per_commit
            )
        )
    boundaries, end = [], archive_count
    while (
        growing_commits
        and end - imported_count > FIRST_COMMIT_ARCHIVES
        and (end := end // _COMMIT_GROWTH) > imported_count
    ):
        boundaries.insert(0, end - imported_count)
    return boundaries


def _split_into_commits(listing: DataFrame, boundaries: list[int]) -> list[DataFrame]:
    """Split the pending archives into batches ordered by path. Already imported archives go in the first batch."""
    if not boundaries:
        return [listing]
    numbered = with_position(listing, ["recorded", "path"])
    position_expr = "IF(recorded, 1, position)"
    batches = [
        numbered.filter(f"{position_expr} BETWEEN {start + 1} AND {end}")
        for start, end in pairwise([0, *boundaries])
    ]
    return [*batches, numbered.filter(f"{position_expr} > {boundaries[-1]}")]


def read_minute_records(files: DataFrame) -> DataFrame:
    """Read each archive's deduplicated and rejected records, adding the ``source`` ID its bars are stored under."""
    records = read_deduplicated_minutes(files)
    # Deriving a source ID costs about as much as parsing a record, so it is done once per archive.
    source_ids = (
        files.select("path").distinct().withColumn("source", unique_source_id("path"))
    )
    return records.join(checkpoint_for_joins(source_ids), "path", "left").select(
        *records.columns, "source"
    )


def _compute_archive_stats(records: DataFrame) -> DataFrame:
    """Count parsed, deduplicated and rejected records per archive and partition."""
    partition_columns = F.expr("date(time) AS trade_date"), exchange_of("symbol").alias(
        "exchange"
    )
    archive_stats = records.groupBy("path", *partition_columns).agg(
        F.expr("count_if(reason = 'archive') AS unreadable"),
        F.expr("count_if(reason <> 'archive') AS invalid_records"),
        F.expr("sum(IF(reason IS NULL, copies, 0)) AS rows_parsed"),
        F.expr("count_if(reason IS NULL) AS rows_written"),
    )
    return archive_stats.withColumn("source", unique_source_id("path"))


def _summarize_archive_outcomes(
    listing: DataFrame, tallies: DataFrame, part_size: int
) -> DataFrame:
    counts = tallies.groupBy("path").agg(
        F.expr("sum(unreadable) AS unreadable"),
        F.expr("sum(invalid_records) AS invalid_records"),
        F.expr("sum(rows_parsed) AS rows_parsed"),
        F.expr("sum(rows_written) AS rows_written"),
        F.expr(f"sum(ceil(rows_written / {part_size})) AS part_files"),
    )
    return (
        listing.join(counts, "path", "left")
        .fillna(0)
        .selectExpr(
            "path",
            "manifest_key",
            "CASE WHEN recorded THEN 'skipped' WHEN unreadable > 0 THEN 'failed' ELSE 'imported' END AS action",
            "invalid_records",
            "rows_parsed",
            "rows_written",
            "part_files",
        )
    )
