"""Tests for the minute history and resampled bars, which are refreshed incrementally from the ingestion log."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barhouse import cli
from barhouse.analytics.resampling import resample_minutes
from barhouse.jobs.derived_tables import refresh_resampled_minutes
from barhouse.jobs.feed_merge import publish_feed
from barhouse.jobs.minute_import import import_minute_files
from barhouse.lake.bookkeeping import read_ingestion_log
from barhouse.lake.cursors import LogCursor
from barhouse.lake.history import fold_history
from barhouse.lake.journal import ChangeSummary, Journal
from barhouse.lake.layouts import (
    ARCHIVED_MINUTE_BARS,
    MINUTE_BARS,
    MINUTE_HISTORY,
    resampled_minute_bars,
)
from barhouse.lake.queries import read_all_minutes
from barhouse.lake.table import Table
from barhouse.quality.lake_health import audit_lake
from tests.support.build import (
    archive,
    make_bar,
    list_data_files,
    make_df,
    find_rewritten_folders,
)
from tests.support.compare import get_physical_plan, collect_tuples

BAR_COLUMNS = ("symbol", "time", "open", "high", "low", "close", "volume", "bar_count")


def run_import(lake, *archives: dict, **options):
    return import_minute_files(
        make_df(lake.spark, "minute_archives", list(archives)), lake, **options
    )


def record(day: int, price: int, symbol: str = "1.SH") -> str:
    return f"{symbol},2024-01-0{day} 09:31:00,{price}"


def assert_matches_full_rebuild(lake) -> None:
    for minutes in (5, 15):
        stored_df = lake.table(resampled_minute_bars(minutes)).read()
        assert collect_tuples(stored_df, *BAR_COLUMNS) == collect_tuples(
            resample_minutes(read_all_minutes(lake), minutes), *BAR_COLUMNS
        )


def test_compaction_writes_one_file_per_day_and_preserves_bars(lake):
    run_import(
        lake,
        *(
            archive(n, f"{n}.zip", *(record(day, n, f"{n % 9}.SH") for day in (2, 3)))
            for n in range(12)
        ),
    )
    uncompacted_df = read_all_minutes(lake)
    files_before = list_data_files(lake.location("curated"))
    bars = collect_tuples(uncompacted_df)
    assert (len(uncompacted_df.inputFiles()), fold_history(lake).added) == (24, 18)
    assert (
        len(read_all_minutes(lake).inputFiles()) == 2
        and collect_tuples(read_all_minutes(lake)) == bars
    )
    assert (
        files_before < list_data_files(lake.location("curated"))
        and fold_history(lake) == ChangeSummary()
    )


def test_compaction_rewrites_only_changed_archive_dates_and_recovers_from_crash(
    spark, lake, power_cut
):
    older_archive = archive(1, "older.zip", record(2, 1), record(5, 1))
    run_import(
        lake,
        older_archive,
        archive(2, "a.zip", record(2, 2), record(3, 2)),
        keep_history=True,
    )
    history_dir = lake.table(MINUTE_HISTORY).location
    files_before = list_data_files(history_dir)
    changed_archive = archive(3, "a.zip", record(4, 3))
    run_import(lake, older_archive, changed_archive)
    expected = [(2, 1, "older.zip"), (4, 3, "a.zip"), (5, 1, "older.zip")]
    assert (
        collect_tuples(read_all_minutes(lake), "day(time)", "open", "origin")
        == expected
    )

    with power_cut(Table, "blank_markers"):
        fold_history(lake)
    assert (
        run_import(lake, older_archive, changed_archive, keep_history=True).skipped == 2
    )
    assert (
        collect_tuples(spark.read.parquet(history_dir), "day(time)", "open", "path")
        == expected
    )
    assert pq.read_table(history_dir).num_rows == 3
    assert find_rewritten_folders(files_before, list_data_files(history_dir)) == {
        f"trade_date=2024-01-0{day}/exchange=SH" for day in (2, 3, 4)
    }
    log_df = read_ingestion_log(lake).filter(
        "table_name = 'minute_history' AND load_no > 1"
    )
    deltas = collect_tuples(
        log_df, "day(max_time)", "new_rows", "replaced_rows", "removed_rows", "files"
    )
    assert deltas == [(2, 0, 1, 0, 1), (3, 0, 0, 1, 1), (4, 1, 0, 0, 1)]
    assert {
        health for (health,) in collect_tuples(audit_lake(spark, lake.root), "health")
    } == {"ok"}


def test_compaction_reads_each_archived_bar_once(spark, lake, monkeypatch):
    run_import(lake, archive(1, "a.zip", record(2, 1)), keep_history=True)
    run_import(lake, archive(2, "b.zip", record(2, 2), record(2, 2, "2.SH")))
    original_read = Table.read_partitions_of
    bars_read = spark.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda _: bars_read.add(1) is None, "boolean"
    ).asNondeterministic()

    def read_and_count(table, partitions):
        df = original_read(table, partitions)
        return (
            df.filter(count_row_udf("symbol"))
            if table.layout is ARCHIVED_MINUTE_BARS
            else df
        )

    monkeypatch.setattr(Table, "read_partitions_of", read_and_count)
    changes = fold_history(lake)
    assert (changes.added, changes.replaced, bars_read.value) == (1, 1, 3)


def publish(lake, *rows: dict) -> None:
    publish_feed(make_df(lake.spark, "minute_feed", list(rows)), lake, MINUTE_BARS)


def test_reader_shuffles_only_dates_with_both_imported_and_merged_bars(lake):
    run_import(
        lake,
        archive(1, "a.zip", record(2, 1), record(3, 1), record(3, 1, "2.SH")),
        keep_history=True,
    )
    publish(lake, make_bar(1, "1.SH", datetime(2024, 1, 4, 9, 31), 2.0))
    assert "Exchange" not in get_physical_plan(read_all_minutes(lake))

    publish(lake, make_bar(2, "1.SH", datetime(2024, 1, 3, 9, 31), 3.0))
    assert collect_tuples(
        read_all_minutes(lake), "day(time)", "open", "feed", "feed_count"
    ) == [
        (2, 1, "archive", 1),
        (3, 1, "archive", 1),
        (3, 3, "staged", 2),
        (4, 2, "staged", 1),
    ]


def test_corrected_minute_bar_rewrites_only_its_partition(lake):
    times = [datetime(2024, 1, day, 9, minute) for day in (2, 3) for minute in (31, 36)]
    rows = [make_bar(1, symbol, time) for symbol in ("1.SH", "2.SZ") for time in times]
    publish(lake, *rows)
    refresh_resampled_minutes(lake)
    files_before = list_data_files(lake.location("curated"))

    publish(
        lake,
        rows[0] | {"seq": 2, "high": 99.0},
        rows[-1] | {"seq": 3},
        rows[2] | {"seq": 0, "high": 99.0},
    )
    cli.main(["refresh-bars", "--lake-root", lake.root])
    corrected_partitions = {
        f"minute_bars_{minutes}m/trade_date=2024-01-02/exchange=SH"
        for minutes in (1, 5, 15)
    }
    resent_partition = "minute_bars_1m/trade_date=2024-01-03/exchange=SZ"
    assert find_rewritten_folders(
        files_before, list_data_files(lake.location("curated"))
    ) == corrected_partitions | {resent_partition}
    assert collect_tuples(
        lake.table(resampled_minute_bars(5)).read().filter("changed_in = 2"), "high"
    ) == [(99.0,)]
    assert_matches_full_rebuild(lake)
    with pytest.raises(ValueError, match="divide a day"):
        refresh_resampled_minutes(lake, [7])


def test_buckets_spanning_midnight_are_correct_after_skipped_and_failed_refreshes(
    lake, power_cut
):
    publish(
        lake,
        make_bar(1, "1.SH", datetime(2024, 1, 2, 23, 50), 1.0),
        make_bar(2, "1.SH", datetime(2024, 1, 5), 2.0),
    )
    refresh_resampled_minutes(lake)
    publish(lake, make_bar(3, "1.SH", datetime(2024, 1, 3), 3.0))
    with power_cut(Journal, "_append"):
        publish(lake, make_bar(4, "1.SH", datetime(2024, 1, 4, 23, 59), 4.0))
    with power_cut(LogCursor, "advance"):
        refresh_resampled_minutes(lake, [5])
    refresh_resampled_minutes(lake)
    assert collect_tuples(
        lake.table(resampled_minute_bars(15)).read(), "day(time)", "open", "close"
    ) == [(3, 1, 3), (5, 4, 2)]
    assert_matches_full_rebuild(lake)


def test_resampled_bars_are_deleted_when_archive_drops_source_minutes(lake):
    for archive_version in (
        archive(1, "a.zip", record(2, 1), record(3, 1)),
        archive(2, "a.zip", record(3, 2)),
    ):
        run_import(lake, archive_version)
        refresh_resampled_minutes(lake, [5])
    assert collect_tuples(
        lake.table(resampled_minute_bars(5)).read(), "day(trade_date)", "open"
    ) == [(3, 2)]
