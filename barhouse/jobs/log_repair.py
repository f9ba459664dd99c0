"""Reconcile the ingestion log with the data files after changes made outside a logged load.

Another tool may have written to a table, a backup may have been restored, or loaders may have logged incorrect counts.
Log consumers cannot see these changes. The repair compares each partition's key count and content digest with the
logged values and records the differences as a load, so the next history fold and refresh rebuild only those days.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.times import EXCHANGE_ZONE
from barhouse.lake.bookkeeping import update_watermarks
from barhouse.lake.journal import Journal, compute_partition_digests
from barhouse.lake.layouts import (
    ARCHIVED_MINUTE_BARS,
    BAR_LAYOUTS,
    INGESTION_LOG,
    MINUTE_BARS,
)
from barhouse.lake.table import Lake
from barhouse.sources.deliveries import MINUTE_FILES
from barhouse.workspace import checkpoint_with_metrics

REPAIR_SOURCE = "repair"

_REPORT_SCHEMA = """table_name string, partition_key string, finding string,
             new_rows bigint, removed_rows bigint, stored_rows bigint"""
_FINDING_SQL = """CASE WHEN found_rows > logged_rows THEN 'grown' WHEN found_rows < logged_rows THEN 'shrunk'
                   WHEN found_digest <> logged_digest THEN 'altered'
                   WHEN found_digest <> 0 AND logged_digest IS NULL THEN 'unverified' END AS finding"""

log = logging.getLogger(__name__)


def repair_log(spark: SparkSession, lake_root: str) -> DataFrame:
    """Log a repair entry for each bar table partition that differs from the log, and return the new entries.

    A partition's ``finding`` is ``grown`` (by ``new_rows`` keys), ``shrunk`` (by ``removed_rows`` keys), ``altered``
    (same key count, different digest) or ``unverified`` (no digest logged yet). Only net changes can be detected.
    After a repair, the bar tables pass the audit and a second repair finds nothing.

    The files are the source of truth: bars and earlier entries are not modified, and lost bars are not restored.
    Watermarks advance to match the stored bars. This requires a full scan, so run it only occasionally, between loads
    and as the lake's writer.
    """
    lake = Lake(spark, lake_root)
    report = spark.createDataFrame([], _REPORT_SCHEMA)
    logged_tables = lake.table(INGESTION_LOG).leading_values()
    for layout in BAR_LAYOUTS:
        journal = Journal(lake, layout)
        if not (journal.table.exists() or layout.name in logged_tables):
            continue
        entries, metrics = checkpoint_with_metrics(
            _find_unlogged_changes(lake, journal), "count(*) AS partitions"
        )
        if metrics["partitions"]:
            log.warning(
                "logging %d partitions of %s as found",
                metrics["partitions"],
                journal.table.location,
            )
            _commit_repair_entries(lake, journal, entries)
            report = report.union(entries.select(report.columns))
    return report


def _find_unlogged_changes(lake: Lake, journal: Journal) -> DataFrame:
    """Return the partitions of the journal's table that differ from the log, each with its ``finding``.

    Merged and imported minute bars share row counts but have separate digests.
    """
    layout = journal.table.layout
    entries = lake.table(INGESTION_LOG).read({"table_name": [layout.name]})
    source_matches_layout = (
        f"(source <=> '{MINUTE_FILES.load_name}') = {layout is ARCHIVED_MINUTE_BARS}"
    )
    logged = entries.filter(
        f"table_name = '{layout.name}' AND status = 'ok' AND partition_key IS NOT NULL"
    )
    logged = logged.groupBy("partition_key").agg(
        F.expr("sum(zeroifnull(new_rows) - zeroifnull(removed_rows)) AS logged_rows"),
        F.expr(
            f"max_by(digest, IF({source_matches_layout}, load_no, NULL)) AS logged_digest"
        ),
    )
    comparison = compute_partition_digests(journal.table, journal.siblings).join(
        logged, "partition_key", "full"
    )
    findings = comparison.fillna(
        0, ["found_rows", "found_digest", "logged_rows"]
    ).selectExpr(
        f"'{layout.name}' AS table_name",
        "partition_key",
        _FINDING_SQL,
        "greatest(found_rows - logged_rows, 0) AS new_rows",
        "greatest(logged_rows - found_rows, 0) AS removed_rows",
        "found_rows AS stored_rows",
        "found_digest AS digest",
    )
    return findings.filter("finding IS NOT NULL")


def _commit_repair_entries(lake: Lake, journal: Journal, entries: DataFrame) -> None:
    """Advance the watermarks and log the repair entries.

    A malformed ``partition_key`` is reconciled but not marked as changed, so log consumers do not reprocess it.
    """
    table = journal.table
    is_imported = journal.table.layout is ARCHIVED_MINUTE_BARS
    layout, source = (
        (MINUTE_BARS, MINUTE_FILES.load_name)
        if is_imported
        else (table.layout, REPAIR_SOURCE)
    )
    entries = entries.withColumns(layout.partition_values())
    entries = entries.withColumn(
        "changed", layout.partition_folder().eqNullSafe(F.col("partition_key"))
    )

    now = F.lit(str(datetime.now(EXCHANGE_ZONE).replace(tzinfo=None))).cast(
        "timestamp_ntz"
    )
    bars = table.read_within(entries.filter("changed").select(*layout.partition_by))
    update_watermarks(lake, {layout: bars.withColumn("ingested_at", now)})
    message_expr = "'found ' || finding || ' by a repair' AS error_message"
    journal.record(
        entries.selectExpr("*", f"'{source}' AS source", "0 AS row_count", message_expr)
    )
