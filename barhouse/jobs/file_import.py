"""Import daily archives and index files into the lake."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barhouse.errors import EmptyInputError, MalformedInputError
from barhouse.lake.distribution import Written
from barhouse.lake.journal import merge_and_log
from barhouse.lake.layouts import DAILY_BARS, INDEX_BARS, REJECTED_RECORDS, Layout
from barhouse.lake.table import Lake
from barhouse.sources.deliveries import DAILY_FILES, INDEX_FILES, FileKind, read_folder
from barhouse.sources.records import (
    read_records,
    rejected_records,
    deduplicate_records,
    valid_records,
)
from barhouse.workspace import cached, checkpoint_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportReport:
    """Metrics for a file import. ``rows_scanned`` counts the valid records before deduplication."""

    rows_scanned: int
    invalid_records: int
    unreadable_archives: int
    written: Written


def import_daily_folder(
    spark: SparkSession, input_dir: str, lake_root: str, *, strict: bool = False
) -> ImportReport:
    """Upsert daily bars from the ZIP archives in ``input_dir`` (non-recursive) into the daily table."""
    files = read_folder(spark, input_dir, DAILY_FILES)
    return import_files(
        files, DAILY_FILES, Lake(spark, lake_root), DAILY_BARS, strict=strict
    )


def import_index_folder(
    spark: SparkSession, input_dir: str, lake_root: str, *, strict: bool = False
) -> ImportReport:
    """Upsert index bars from the CSV files in ``input_dir`` (non-recursive) into the index table."""
    files = read_folder(spark, input_dir, INDEX_FILES)
    return import_files(
        files, INDEX_FILES, Lake(spark, lake_root), INDEX_BARS, strict=strict
    )


def import_files(
    files: DataFrame,
    kind: FileKind,
    lake: Lake,
    layout: Layout,
    *,
    strict: bool = False,
) -> ImportReport:
    """Upsert the last valid record per symbol and date into a table, with its file path as ``source``.

    Invalid records and unreadable archives are quarantined in an error table. With ``strict`` they fail the import
    before any bar is written. The report's metrics are collected in the same pass that selects the rejected records.
    """
    with cached(deduplicate_records(read_records(files, kind), kind)) as records:
        rejected, metrics = checkpoint_with_metrics(
            records,
            "zeroifnull(sum(IF(reason IS NULL, copies, 0))) AS rows_scanned",
            "count_if(reason <> 'archive') AS invalid_records",
            "count_if(reason = 'archive') AS unreadable_archives",
            only="reason IS NOT NULL",
        )
        if not metrics["rows_scanned"]:
            require_files(files, kind)
        if metrics["invalid_records"] or metrics["unreadable_archives"]:
            quarantine(rejected, lake, strict=strict)
        bars = valid_records(records).withColumnRenamed("path", "source")
        failures = (
            get_archive_failures(rejected) if metrics["unreadable_archives"] else None
        )
        write_stats = merge_and_log(
            lake, layout, kind.load_name, bars, failures, cache=False
        )
    report = ImportReport(**metrics, written=write_stats)
    log.info("imported %s files: %s", kind.dataset, report)
    return report


def require_files(files: DataFrame, kind: FileKind) -> None:
    """Raise ``EmptyInputError`` if there are no files, which usually means the input directory is wrong."""
    if files.isEmpty():
        raise EmptyInputError(
            f"there are no .{kind.extension} files of {kind.dataset} bars to import"
        )


def get_archive_failures(records: DataFrame) -> DataFrame:
    """Return the unreadable archives in ``records`` as failure entries for the ingestion log."""
    message_expr = (
        "concat('delivery ', file_id, ' cannot be unpacked') AS error_message"
    )
    return records.filter("reason = 'archive'").selectExpr(
        "path AS source", message_expr
    )


def quarantine(records: DataFrame, lake: Lake, *, strict: bool = False) -> None:
    """Append rejected records to the error table, then raise ``MalformedInputError`` if ``strict`` is set."""
    table = lake.table(REJECTED_RECORDS)
    table.append_new(rejected_records(records))
    message = f"invalid records and unreadable archives are listed in {table.location}"
    if strict:
        raise MalformedInputError(message)
    log.warning(message)
