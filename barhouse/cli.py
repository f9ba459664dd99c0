"""Command-line interface. Run ``python -m barhouse COMMAND``, or pass the same file to ``spark-submit``."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import time

from pyspark.sql import DataFrame, SparkSession

from barhouse.jobs.backfill import backfill_daily
from barhouse.jobs.derived_tables import refresh_resampled_minutes
from barhouse.jobs.file_import import import_daily_folder, import_index_folder
from barhouse.jobs.lake_build import BuildReport, build_lake
from barhouse.jobs.legacy_migration import migrate_daily_table
from barhouse.jobs.log_repair import repair_log
from barhouse.jobs.minute_import import import_minute_folder
from barhouse.jobs.replay import replay_daily, replay_minutes
from barhouse.jobs.sync import SyncReport, sync_daily
from barhouse.jobs.sync_planning import DEFAULT_CHUNK_SIZE
from barhouse.lake.archive_store import DEFAULT_PART_SIZE
from barhouse.lake.catalog import register_lake
from barhouse.lake.compaction import compact, get_partition_sizes
from barhouse.lake.distribution import Written
from barhouse.lake.history import fold_history
from barhouse.lake.journal import ChangeSummary
from barhouse.lake.layouts import (
    ARCHIVED_MINUTE_BARS,
    BAR_TABLE_NAMES,
    INGESTION_LOG,
    MINUTE_HISTORY,
    RESAMPLED_WIDTHS,
)
from barhouse.lake.state import MINUTE_MANIFEST, Manifest, parse_day
from barhouse.lake.table import Lake, Table
from barhouse.quality.inbox import inspect_folder, summarize_inspection
from barhouse.quality.lake_health import audit_lake
from barhouse.session import session_builder
from barhouse.sources.deliveries import DAILY_FILES, INDEX_FILES, MINUTE_FILES
from barhouse.sources.service import (
    DEFAULT_CONCURRENCY,
    DEFAULT_TIMEOUT_SECONDS,
    HttpService,
)
from barhouse.sources.tables import SCHEMAS
from barhouse.streaming.close_of_day import (
    DEFAULT_CUT_OFF,
    get_last_closed_day,
    publish_after_close,
)
from barhouse.streaming.runner import read_staging

# Read the token from the environment to keep it out of shell histories and process lists.
TOKEN_ENV_VAR = "BARHOUSE_SERVICE_TOKEN"

_FILE_KINDS = {kind.dataset: kind for kind in (DAILY_FILES, INDEX_FILES, MINUTE_FILES)}


def _service(base_url: str, timeout: float) -> HttpService:
    return HttpService(base_url, os.environ.get(TOKEN_ENV_VAR), timeout)


def _sync_over_http(
    spark: SparkSession, base_url: str, timeout: float, **options
) -> SyncReport:
    """Fetch daily bars from the live service, save the payloads, and merge the bars into the daily table."""
    return sync_daily(spark, _service(base_url, timeout), keep_raw=True, **options)


def _backfill_over_http(
    spark: SparkSession, base_url: str, timeout: float, **options
) -> dict[str, int]:
    """Backfill missing daily bars for listed stocks from the live service, and count the outcomes."""
    return dict(
        backfill_daily(spark, _service(base_url, timeout), **options)
        .days.groupBy("outcome")
        .count()
        .collect()
    )


def _build_from_folders(spark: SparkSession, replies: str, **folders) -> BuildReport:
    """Import the daily, index and minute folders, and merge a Parquet table of recorded replies."""
    return build_lake(
        spark,
        replies=spark.read.schema(SCHEMAS["market_replies"]).parquet(replies),
        **folders,
    )


def _inspect_folder(
    spark: SparkSession,
    lake_root: str,
    input_dir: str,
    dataset: str,
    output_dir: str | None,
) -> dict[str, dict]:
    """Count the files that a folder import would read or skip, and the bytes that it would decompress."""
    kind = _FILE_KINDS[dataset]
    manifest = (
        Manifest(spark, Lake(spark, lake_root).location(MINUTE_MANIFEST))
        if kind is MINUTE_FILES
        else None
    )
    inspection = inspect_folder(spark, input_dir, kind, manifest)
    if output_dir:
        inspection.write.parquet(output_dir)
    totals = [row.asDict() for row in summarize_inspection(inspection).collect()]
    return {metrics.pop("finding"): metrics for metrics in totals}


def _sum_columns(df: DataFrame, *columns: str) -> dict[str, int]:
    return (
        df.selectExpr(*(f"zeroifnull(sum({column})) AS {column}" for column in columns))
        .first()
        .asDict()
    )


def _migrate(spark: SparkSession, old_root: str, lake_root: str) -> dict[str, int]:
    """Migrate daily bars from a legacy lake, whose files mix two schemas, into one typed table."""
    return _sum_columns(
        migrate_daily_table(spark, old_root, lake_root),
        "rows_read",
        "rows_written",
        "rows_set_aside",
    )


def _compact_table(
    spark: SparkSession, lake_root: str, table: str
) -> dict[str, dict[str, int]]:
    """Compact a table's fragmented partitions into a few large sorted files, in each of its stored layouts."""
    lake = Lake(spark, lake_root)
    tables = (
        [lake.table(INGESTION_LOG)]
        if table == INGESTION_LOG.name
        else lake.tables_named(table)
    )
    return {table.location: _compact_and_count_files(lake, table) for table in tables}


def _compact_and_count_files(lake: Lake, table: Table) -> dict[str, int]:
    """Compact a table and return the number of files a reader opens before and after.

    Archived minute bars are compacted by merging them into the minute history.
    """
    if table.layout is not ARCHIVED_MINUTE_BARS:
        return _sum_columns(compact(table), "files_before", "files_after")
    fold_history(lake)
    tiers = {"files_before": table, "files_after": lake.table(MINUTE_HISTORY)}
    return {
        metric: _sum_columns(get_partition_sizes(tier), "files")["files"]
        for metric, tier in tiers.items()
        if tier.exists()
    }


def _update_history(
    spark: SparkSession, lake_root: str, in_full: bool
) -> ChangeSummary:
    """Update the minute history from the imported archives."""
    return fold_history(Lake(spark, lake_root), in_full=in_full)


def _refresh_bars(
    spark: SparkSession, lake_root: str, widths: Sequence[int]
) -> dict[int, Written]:
    """Refresh the resampled bar tables from the minute bars, rebuilding only the days that changed."""
    return refresh_resampled_minutes(Lake(spark, lake_root), widths)


def _audit(spark: SparkSession, lake_root: str) -> dict[str, int]:
    """Compare each partition's stored keys with the ingestion log, and count partitions by health status."""
    return dict(audit_lake(spark, lake_root).groupBy("health").count().collect())


def _repair_log(spark: SparkSession, lake_root: str) -> dict[str, int]:
    """Record out-of-band changes in the ingestion log, and count partitions by finding."""
    return dict(repair_log(spark, lake_root).groupBy("finding").count().collect())


def _run_sql(
    spark: SparkSession, lake_root: str, statement: str, output_dir: str
) -> str:
    """Run a SQL query against the lake's tables, such as lake.daily_bars, and write the result as Parquet."""
    register_lake(spark, lake_root)
    spark.sql(statement).write.parquet(output_dir)
    return output_dir


def _publish_days(
    spark: SparkSession, lake_root: str, staging_dir: str, **options
) -> str:
    """Publish minute bars from a staging folder, once per trading day after market close."""
    lake = Lake(spark, lake_root)
    publish_after_close(
        read_staging(spark, staging_dir, "minute_feed"), lake, **options
    ).awaitTermination()
    return f"closed through {get_last_closed_day(lake)}"


def _import_manifest(spark: SparkSession, lake_root: str, text_file: str) -> str:
    """Import a text manifest of path, size and mtime lines, so that its archives are not imported again."""
    manifest = Manifest(spark, Lake(spark, lake_root).location(MINUTE_MANIFEST))
    manifest.adopt_lines(spark.read.text(text_file))
    return manifest.location


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barhouse", description="Load and maintain a lake of price bars."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--lake-root",
            required=True,
            help="a folder or URI such as s3a://bucket/lake",
        )
        return subparser

    sync_parser = add_command("sync-daily", _sync_over_http)
    backfill_parser = add_command("backfill-daily", _backfill_over_http)
    for fetch_parser in (sync_parser, backfill_parser):
        fetch_parser.add_argument(
            "--base-url",
            required=True,
            help=f"the service; its token is read from {TOKEN_ENV_VAR}",
        )
        fetch_parser.add_argument(
            "--chunk-size",
            type=int,
            default=DEFAULT_CHUNK_SIZE,
            help="symbols per request",
        )
        fetch_parser.add_argument(
            "--concurrency",
            type=int,
            default=DEFAULT_CONCURRENCY,
            help="requests in flight",
        )
        fetch_parser.add_argument(
            "--timeout",
            type=float,
            default=DEFAULT_TIMEOUT_SECONDS,
            help="seconds per request",
        )
    sync_parser.add_argument(
        "--start-date", type=parse_day, required=True, help="YYYY-MM-DD or YYYYMMDD"
    )
    sync_parser.add_argument(
        "--end-date", type=parse_day, required=True, help="inclusive"
    )
    sync_parser.add_argument(
        "--symbol-file",
        help="one symbol per line (default: the A-shares that the service lists)",
    )
    sync_parser.add_argument(
        "--incremental",
        action="store_true",
        help="start after the watermark, and move it",
    )
    sync_parser.add_argument(
        "--watermark-location", help="default: under meta/ in the lake"
    )

    for name, job in (
        ("import-daily-zip", import_daily_folder),
        ("import-index-csv", import_index_folder),
        ("import-minute-zip", import_minute_folder),
    ):
        import_parser = add_command(name, job)
        import_parser.add_argument("--input-dir", required=True)
        import_parser.add_argument(
            "--strict", action="store_true", help="stop if anything is rejected"
        )
        if job is import_minute_folder:
            import_parser.add_argument(
                "--part-size", type=int, default=DEFAULT_PART_SIZE, help="rows per file"
            )
            import_parser.add_argument(
                "--archives-per-commit",
                type=int,
                help="most redone on a restart; by default commits grow with the lake",
            )
            import_parser.add_argument(
                "--manifest-location", help="default: under meta/ in the lake"
            )
            import_parser.add_argument(
                "--keep-history",
                action="store_true",
                help="fold the changes into large files",
            )

    inspect_parser = add_command("inspect-folder", _inspect_folder)
    inspect_parser.add_argument("--input-dir", required=True)
    inspect_parser.add_argument("--dataset", choices=list(_FILE_KINDS), required=True)
    inspect_parser.add_argument(
        "--output-dir", help="a new folder for a Parquet table with one row per file"
    )

    for name, job in (
        ("replay-daily", replay_daily),
        ("replay-minutes", replay_minutes),
    ):
        replay_parser = add_command(name, job)
        replay_parser.add_argument("--raw-root", required=True)
        replay_parser.add_argument("--vendor")
        replay_parser.add_argument("--first-date", type=parse_day)
        replay_parser.add_argument("--last-date", type=parse_day)

    build_lake_parser = add_command("build-lake", _build_from_folders)
    for name in ("--daily-dir", "--index-dir", "--minute-dir", "--replies"):
        build_lake_parser.add_argument(name, required=True)

    add_command("migrate-daily", _migrate).add_argument("--old-root", required=True)
    table_names = [*BAR_TABLE_NAMES, INGESTION_LOG.name]
    add_command("compact", _compact_table).add_argument(
        "--table", choices=table_names, required=True
    )
    add_command("adopt-manifest", _import_manifest).add_argument(
        "--text-file", required=True
    )
    add_command("refresh-bars", _refresh_bars).add_argument(
        "--widths", type=int, nargs="+", default=RESAMPLED_WIDTHS
    )
    add_command("audit", _audit)
    add_command("repair-log", _repair_log)
    history_parser = add_command("fold-history", _update_history)
    history_parser.add_argument(
        "--in-full",
        action="store_true",
        help="compare all days, not just those that imports changed",
    )

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--output-dir", required=True, help="a folder that does not exist yet"
    )

    publish_parser = add_command("publish-days", _publish_days)
    publish_parser.add_argument("--staging-dir", required=True)
    publish_parser.add_argument(
        "--cut-off",
        type=time.fromisoformat,
        default=DEFAULT_CUT_OFF,
        help="HH:MM, exchange time",
    )
    publish_parser.add_argument(
        "--every",
        help='keep running at an interval such as "1 minute" (default: stop when done)',
    )
    publish_parser.add_argument(
        "--widths",
        type=int,
        nargs="+",
        default=(),
        help="also keep up wider bars, such as 5 15",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    print(options.pop("job")(spark, **options))
