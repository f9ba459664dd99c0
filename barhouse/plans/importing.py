"""Pipelines that import delivered files and audit the import folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.bars import BAR_KEY
from barhouse.functions.symbols import exchange_of
from barhouse.jobs.file_import import import_files, quarantine
from barhouse.jobs.minute_import import import_minute_files
from barhouse.lake.archive_store import ArchiveStore
from barhouse.lake.layouts import DAILY_BARS, INDEX_BARS, REJECTED_RECORDS, Layout
from barhouse.lake.state import MINUTE_MANIFEST, Manifest
from barhouse.lake.table import Lake
from barhouse.operators.latest import latest_per_key
from barhouse.plans import inputs
from barhouse.plans import sql_fragments as sql
from barhouse.quality import files, reconciliation
from barhouse.sources.deliveries import (
    DAILY_FILES,
    INDEX_FILES,
    MINUTE_FILES,
    VENDOR_NAMES,
    FileKind,
    filter_importable_files,
    deduplicate_deliveries,
)
from barhouse.sources.records import FILE_ORDER, read_records, valid_records
from barhouse.sources.tables import read_table
from barhouse.workspace import checkpointed


def _parse_source_files(
    spark: SparkSession, data_dir: str, kind: FileKind
) -> DataFrame:
    records = valid_records(
        read_records(inputs.read_importable_files(spark, data_dir, kind), kind)
    )
    columns = (
        *FILE_ORDER,
        "symbol",
        exchange_of("symbol").alias("exchange"),
        "time",
        *kind.measures,
    )
    return records.select(*columns).withColumnsRenamed(VENDOR_NAMES)


def parse_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid daily archive records with their source positions, without deduplicating."""
    return _parse_source_files(spark, data_dir, DAILY_FILES)


def parse_index_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid index file records with their source positions."""
    return _parse_source_files(spark, data_dir, INDEX_FILES)


def parse_minute_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid minute archive records with their source positions."""
    return _parse_source_files(spark, data_dir, MINUTE_FILES)


def _import_monthly(
    spark: SparkSession, data_dir: str, kind: FileKind, layout: Layout
) -> DataFrame:
    lake = Lake.empty(spark)
    import_files(
        inputs.read_importable_files(spark, data_dir, kind), kind, lake, layout
    )
    bars = (
        lake.table(layout)
        .read()
        .select("symbol", "exchange", "time", *kind.measures, "year", "month")
    )
    return bars.withColumnsRenamed(VENDOR_NAMES)


def import_daily_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the daily archives and return the daily table with the vendor's column names."""
    return _import_monthly(spark, data_dir, DAILY_FILES, DAILY_BARS)


def import_index_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the index files and return the index table with the vendor's column names."""
    return _import_monthly(spark, data_dir, INDEX_FILES, INDEX_BARS)


def import_minute_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the minute archives and return the stored bars, without deduplicating across archives."""
    lake = Lake.empty(spark)
    import_minute_files(
        inputs.read_importable_files(spark, data_dir, MINUTE_FILES), lake
    )
    bars = (
        ArchiveStore(lake)
        .read()
        .select(
            "path", "symbol", "exchange", "time", "trade_date", *MINUTE_FILES.measures
        )
    )
    return bars.withColumnsRenamed(VENDOR_NAMES)


def _stage_manifest(lake: Lake, data_dir: str) -> Manifest:
    manifest = Manifest(lake.spark, lake.location(MINUTE_MANIFEST))
    manifest.adopt_lines(
        read_table(lake.spark, data_dir, "manifest_lines").select("line")
    )
    return manifest


def import_minute_zip_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an import from the staged manifest and return the outcome for each minute archive."""
    lake = Lake.empty(spark)
    manifest = _stage_manifest(lake, data_dir)
    archives = import_minute_files(
        inputs.read_importable_files(spark, data_dir, MINUTE_FILES), lake
    ).archives
    return (
        manifest.mark(archives)
        .select(*archives.columns, "recorded")
        .drop("invalid_records")
    )


def reimport_changed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each path's first delivery, then its latest, and count the changes made by the second import."""
    lake = Lake.empty(spark)
    deliveries = filter_importable_files(
        read_table(spark, data_dir, "minute_archives"), MINUTE_FILES
    )
    import_minute_files(deduplicate_deliveries(deliveries, F.min("file_id")), lake)
    initial_snapshot = checkpointed(ArchiveStore(lake).read())
    reimport_result = import_minute_files(
        deduplicate_deliveries(deliveries, F.max("file_id")), lake
    )
    changes = reconciliation.diff_archive_snapshots(
        initial_snapshot, ArchiveStore(lake).read()
    )
    return changes.join(
        reimport_result.archives.selectExpr(
            "path", "action = 'imported' AS reimported"
        ),
        "path",
    )


def merge_overlapping_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate minute bars by symbol and time across all archives, flagging conflicting values."""
    records = valid_records(
        read_records(
            inputs.read_importable_files(spark, data_dir, MINUTE_FILES), MINUTE_FILES
        )
    )
    archive_bars = latest_per_key(
        records, ["file_id", *BAR_KEY], ["member_no", "record_no"]
    ).drop("member_no", "record_no")
    bars = reconciliation.merge_archive_bars(archive_bars).withColumn(
        "exchange", exchange_of("symbol")
    )
    columns = (
        "symbol",
        "exchange",
        "time",
        "path",
        *MINUTE_FILES.measures,
        "archive_count",
        "conflicting",
    )
    return bars.select(*columns).withColumnsRenamed(VENDOR_NAMES)


def quarantine_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records rejected by the three importers and return the error table."""
    lake = Lake.empty(spark)
    quarantine(
        files.read_records_for_checks(inputs.read_import_folders(spark, data_dir)), lake
    )
    return lake.table(REJECTED_RECORDS).read().drop("file_id")


def ingest_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return read, parsed and retained counts for the three importers."""
    return files.compute_import_counts(inputs.read_import_folders(spark, data_dir))


def profile_file_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric, invalid and missing values of each measure in the delivered files."""
    return files.profile_cells(inputs.read_import_folders(spark, data_dir))


def list_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that each importer would read, with their source IDs."""
    return files.source_files(inputs.read_import_folders(spark, data_dir))


_MINUTE_ARCHIVES_SQL = sql.importable_files_sql("minute_archives", ".*[.]zip")

LIST_SOURCE_FILES_SQL = f"""
WITH files AS (
    SELECT 'daily' AS dataset, path, size_bytes, mtime_secs FROM {sql.importable_files_sql("daily_archives", "[^/]*[.]zip")}
    UNION ALL SELECT 'minute', path, size_bytes, mtime_secs FROM {_MINUTE_ARCHIVES_SQL}
    UNION ALL SELECT 'index', path, size_bytes, mtime_secs FROM {sql.importable_files_sql("index_files", "[^/]*[.]csv")}),
named AS (
    SELECT *, trim(regexp_replace(regexp_replace(path, '[^A-Za-z0-9._-]', '_', 'g'), '_+', '_', 'g'), '_') AS source_id
    FROM files)
SELECT *, count(*) OVER (PARTITION BY dataset, source_id) > 1 AS id_shared FROM named"""


def audit_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each minute archive path as done, new, changed or orphaned, based on the staged manifest."""
    manifest_lines = read_table(spark, data_dir, "manifest_lines").select("line")
    return files.compare_with_manifest(
        inputs.read_importable_files(spark, data_dir, MINUTE_FILES), manifest_lines
    )


AUDIT_MANIFEST_SQL = f"""
WITH lines AS (
    SELECT {sql.trim_sql("line")} AS text, split_part(text, chr(9), 1) AS path FROM manifest_lines WHERE text <> '')
SELECT path,
       CASE WHEN bool_or(text = path || chr(9) || size_bytes || chr(9) || mtime_secs) THEN 'done'
            WHEN size_bytes IS NULL THEN 'orphan' WHEN count(text) > 0 THEN 'changed' ELSE 'new' END AS state,
       count(text) AS line_count, size_bytes
FROM {_MINUTE_ARCHIVES_SQL} FULL JOIN lines USING (path)
GROUP BY path, size_bytes"""


def skip_ingested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the minute archives not yet recorded in the staged manifest, without reading their contents."""
    listing = _stage_manifest(Lake.empty(spark), data_dir).check(
        inputs.read_importable_files(spark, data_dir, MINUTE_FILES)
    )
    return listing.filter("NOT recorded").select("path", "manifest_key")


SKIP_INGESTED_FILES_SQL = f"""
SELECT path, concat_ws(chr(9), path, size_bytes, mtime_secs) AS manifest_key FROM {_MINUTE_ARCHIVES_SQL}
WHERE manifest_key NOT IN (SELECT {sql.trim_sql("line")} FROM manifest_lines)"""
