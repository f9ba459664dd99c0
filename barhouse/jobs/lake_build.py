"""Build a lake from all three import folders and a table of service replies."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.jobs.file_import import ImportReport, import_files
from barhouse.jobs.minute_import import MinuteImportReport, import_minute_files
from barhouse.jobs.reply_loads import (
    REPLY_COLUMNS,
    get_raw_layer,
    get_reply_failures,
    quarantine_failed_replies,
)
from barhouse.jobs.sync import SyncReport
from barhouse.lake.journal import merge_and_log
from barhouse.lake.layouts import DAILY_BARS, INDEX_BARS
from barhouse.lake.state import StateFile
from barhouse.lake.table import Lake
from barhouse.sources import market_bars
from barhouse.sources.deliveries import (
    DAILY_FILES,
    INDEX_FILES,
    MINUTE_FILES,
    FileKind,
    manifest_key,
    read_folder,
)
from barhouse.workspace import cached

_REPLIES_LOAD_NAME = "replies"

# A build's loads in execution order, identified by their `source` in the ingestion log.
BUILD_LOADS = (
    DAILY_FILES.load_name,
    INDEX_FILES.load_name,
    MINUTE_FILES.load_name,
    _REPLIES_LOAD_NAME,
)


@dataclass(frozen=True)
class BuildReport:
    """Reports for a build's four loads. None means that an earlier build already completed the load."""

    daily: ImportReport | None
    index: ImportReport | None
    minute: MinuteImportReport
    replies: SyncReport | None


def build_lake(
    spark: SparkSession,
    daily_dir: str,
    index_dir: str,
    minute_dir: str,
    replies: DataFrame,
    lake_root: str,
) -> BuildReport:
    """Import the daily, index and minute folders, then upsert the daily bars in ``replies``, logging every load.

    An interrupted build is safe to restart. It skips minute archives that are already imported, and any other load
    that completed with the same input. Reruns are therefore idempotent and add nothing to the ingestion log.
    """
    input_dirs = {
        DAILY_FILES: daily_dir,
        INDEX_FILES: index_dir,
        MINUTE_FILES: minute_dir,
    }
    files = {
        kind: read_folder(spark, input_dir, kind)
        for kind, input_dir in input_dirs.items()
    }
    return load_all(files, replies, Lake(spark, lake_root), growing_commits=True)


def load_all(
    files: Mapping[FileKind, DataFrame],
    replies: DataFrame,
    lake: Lake,
    archives_per_commit: int | None = None,
    growing_commits: bool = False,
) -> BuildReport:
    """Run the same loads as ``build_lake``, taking the input files as DataFrames."""
    progress = StateFile(lake.spark, lake.location("meta/ingestion/build.json"))

    def run_if_changed(
        load_name: str, fingerprints: list[str], load_fn: Callable, *args
    ):
        if progress.read().get(load_name) == fingerprints:
            return None
        report = load_fn(*args)
        progress.write(**progress.read() | {load_name: fingerprints})
        return report

    daily_fingerprint, index_fingerprint = (
        _fingerprint(files[kind], manifest_key()) for kind in (DAILY_FILES, INDEX_FILES)
    )
    # Replies take precedence over archives, so they must be merged again whenever the archives are reloaded.
    reply_load_fingerprints = [
        daily_fingerprint,
        _fingerprint(replies, F.struct("reply_id", "fetched_at")),
    ]
    commit_options = {
        "archives_per_commit": archives_per_commit,
        "growing_commits": growing_commits,
    }
    return BuildReport(
        run_if_changed(
            DAILY_FILES.load_name,
            [daily_fingerprint],
            import_files,
            files[DAILY_FILES],
            DAILY_FILES,
            lake,
            DAILY_BARS,
        ),
        run_if_changed(
            INDEX_FILES.load_name,
            [index_fingerprint],
            import_files,
            files[INDEX_FILES],
            INDEX_FILES,
            lake,
            INDEX_BARS,
        ),
        import_minute_files(files[MINUTE_FILES], lake, **commit_options),
        run_if_changed(
            _REPLIES_LOAD_NAME,
            reply_load_fingerprints,
            merge_daily_replies,
            replies,
            lake,
        ),
    )


def _fingerprint(df: DataFrame, key_column: Column) -> str:
    """Return an order-independent fingerprint of the file or reply keys in ``df``, without reading their content."""
    return df.select(
        F.concat_ws(":", F.count("*"), F.bit_xor(F.xxhash64(key_column)))
    ).first()[0]


def merge_daily_replies(replies: DataFrame, lake: Lake) -> SyncReport:
    """Land successful daily replies, quarantine failed ones, and upsert the latest bar per symbol and date."""
    replies = market_bars.filter_by_period(replies, market_bars.DAILY)
    get_raw_layer(lake).land(replies)
    with cached(market_bars.open_bar_replies(replies, REPLY_COLUMNS)) as parsed_replies:
        failed_count = quarantine_failed_replies(parsed_replies, lake)
        bars = market_bars.with_lineage(
            market_bars.get_latest_bars(
                market_bars.select_dated_bars(market_bars.bars_of(parsed_replies))
            )
        )
        failures = get_reply_failures(parsed_replies) if failed_count else None
        return SyncReport(
            merge_and_log(lake, DAILY_BARS, _REPLIES_LOAD_NAME, bars, failures),
            failed_count,
        )
