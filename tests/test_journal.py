"""Tests for the ingestion log under reruns, changed archives and crashes, and for the lake audit."""

from datetime import date, datetime

import pytest

from barhouse import cli
from barhouse.jobs.file_import import import_files
from barhouse.jobs.minute_import import import_minute_files
from barhouse.lake.bookkeeping import import_external_log, read_ingestion_log
from barhouse.lake.journal import Journal
from barhouse.lake.layouts import (
    ARCHIVED_MINUTE_BARS,
    DAILY_BARS,
    UNHEALTHY_PARTITIONS,
    WATERMARKS,
)
from barhouse.lake.state import StateFile
from barhouse.lake.table import Table
from barhouse.plans import inputs
from barhouse.quality.files import compute_import_counts
from barhouse.quality.lake_health import audit_lake
from barhouse.sources.deliveries import DAILY_FILES
from tests.support.build import (
    archive,
    list_data_files,
    make_df,
    find_rewritten_folders,
)
from tests.support.compare import collect_tuples

JAN, FEB = date(2024, 1, 31), date(2024, 2, 1)
DELTA_COLUMNS = ("new_rows", "replaced_rows", "removed_rows", "stored_rows")


def load(lake, *bars: tuple):
    df = make_df(
        lake.spark,
        "symbol string, time date, open double, close double, seq bigint",
        list(bars),
    )
    return Journal(lake, DAILY_BARS).merge("test", df)


def logged(lake, *columns: str) -> list[tuple]:
    return collect_tuples(
        read_ingestion_log(lake).filter("status = 'ok'"), "load_no", *columns
    )


def assert_healthy(lake) -> None:
    assert {
        health
        for (health,) in collect_tuples(audit_lake(lake.spark, lake.root), "health")
    } == {"ok"}


def test_logs_reverted_value_but_not_identical_rerun(lake):
    for close in (1.0, 2.0, 1.0, 1.0):
        changes = load(lake, ("1.SH", JAN, float("nan"), close, 7))
    assert logged(lake, *DELTA_COLUMNS) == [
        (1, 1, 0, 0, 1),
        (2, 0, 1, 0, 1),
        (3, 0, 1, 0, 1),
    ]
    assert (changes.keys_brought, changes.changed_partitions) == (1, 0)
    first, second, third = (digest for _, digest in logged(lake, "digest"))
    assert first == third != second


def test_rewrites_only_partitions_with_changed_rows(lake):
    bars = [
        ("1.SH", JAN, 1.0, None, 1),
        ("1.SH", FEB, 1.0, None, 2),
        ("2.a/b=c", FEB, 1.0, None, 3),
    ]
    load(lake, *bars)
    table = lake.table(DAILY_BARS)
    files_before = list_data_files(table.location)
    table.merge(table.read())
    assert list_data_files(table.location) == files_before

    load(lake, bars[0], ("1.SH", FEB, None, 1.0, 2), ("2.a/b=c", FEB, 1.0, None, 4))
    expected_partitions = {
        f"exchange={exchange}/year=2024/month=02" for exchange in ("SH", "a%2Fb%3Dc")
    }
    assert (
        find_rewritten_folders(files_before, list_data_files(table.location))
        == expected_partitions
    )
    entries = [
        entry[2:]
        for entry in logged(lake, "partition_key", "changed", "replaced_rows")
        if entry[0] == 2
    ]
    assert entries == [(False, 0), (True, 1), (True, 0)]


@pytest.mark.parametrize(
    "owner, method",
    [(Table, "write_revision"), (Journal, "_finished"), (Journal, "_append")],
)
def test_retried_load_is_counted_once_after_crash_at_any_step(
    lake, power_cut, owner, method
):
    load(lake, ("1.SH", JAN, 1.0, 1.0, 1))
    corrections = ("1.SH", JAN, 2.0, 2.0, 2), ("2.SH", FEB, 2.0, 2.0, 3)
    with power_cut(owner, method):
        load(lake, *corrections)
    assert len(logged(lake)) == 1
    load(lake, *corrections)
    entries = [
        entry[1:]
        for entry in logged(lake, "month(max_time)", "row_count", *DELTA_COLUMNS)
    ]
    assert entries == [(1, 1, 1, 0, 0, 1), (1, 1, 0, 1, 0, 1), (2, 1, 1, 0, 0, 1)]
    assert collect_tuples(
        lake.table(WATERMARKS).read().filter("symbol IS NULL"), "date(last_time)"
    ) == [(FEB,)]


def test_logged_but_uncommitted_load_is_not_logged_again(lake):
    load(lake, ("1.SH", JAN, 1.0, 1.0, 1))
    state = StateFile(
        lake.spark, lake.location("meta/ingestion/journal/daily_bars.json")
    )
    state.write(last_load_no=0, writing=DAILY_BARS.partition_by)
    assert Journal(lake, DAILY_BARS).load_no == 2 and logged(lake, "new_rows") == [
        (1, 1)
    ]


def minutes(file_id: int, path: str, *minute_values: int, price: int = 1) -> dict:
    return archive(
        file_id,
        path,
        *(f"1.SH,2024-01-02 09:{minute}:00,{price}" for minute in minute_values),
    )


def test_smaller_archive_removes_keys_after_partial_write(
    spark, lake, monkeypatch, power_cut
):
    def run_import(*archives):
        import_minute_files(make_df(spark, "minute_archives", list(archives)), lake)

    run_import(minutes(1, "a.zip", 31, 32, 33), minutes(2, "b.zip", 33, 34, 35))
    original_write = Table.write

    def write_one_archive(table, df, *args):
        original_write(
            table,
            df.filter("path = 'a.zip'") if table.layout is ARCHIVED_MINUTE_BARS else df,
            *args,
        )

    smaller_archives = minutes(3, "a.zip", 31, price=2), minutes(4, "b.zip", 36)
    with monkeypatch.context() as patch, power_cut(Journal, "_finished"):
        patch.setattr(Table, "write", write_one_archive)
        run_import(*smaller_archives)
    run_import(*smaller_archives)
    assert logged(lake, *DELTA_COLUMNS) == [
        (1, 5, 0, 0, 5),
        (2, 0, None, 1, 4),
        (3, 1, 0, 3, 2),
    ]
    assert_healthy(lake)


def test_observed_totals_match_import_statistics(spark, lake, data_dir):
    files_df = inputs.read_importable_files(spark, data_dir, DAILY_FILES)
    report = import_files(files_df, DAILY_FILES, lake, DAILY_BARS)
    counts_df = compute_import_counts({DAILY_FILES: files_df})
    count_exprs = (
        "rows_parsed",
        "records - rows_parsed",
        "unreadable_files",
        "rows_written",
    )
    observed = (
        report.rows_scanned,
        report.invalid_records,
        report.unreadable_archives,
        report.written.rows,
    )
    assert collect_tuples(counts_df.filter("level = 'total'"), *count_exprs) == [
        observed
    ] and all(observed)


def test_audit_classifies_mismatches_without_modifying_data(spark, lake, capsys):
    bars = [(f"{n}.{exchange}", JAN) for exchange in "ABCD" for n in (1, 2)]
    lake.table(DAILY_BARS).append(
        make_df(spark, "symbol string, time date", bars + bars[:1])
    )
    logged_counts = [
        ("A", 3, "ok"),
        ("A", -1, "ok"),
        ("B", 2, "failed"),
        ("C", 1, "ok"),
        ("D", 5, "ok"),
        ("E", 1, "ok"),
    ]
    entries = [
        {
            "entry_id": entry_id,
            "table_name": "daily_bars",
            "new_rows": count,
            "status": status,
        }
        | {
            "partition_key": f"exchange={exchange}/year=2024/month=01",
            "ingested_at": datetime(2024, 2, 1),
        }
        for entry_id, (exchange, count, status) in enumerate(logged_counts)
    ]
    for _ in range(2):
        import_external_log(lake, make_df(spark, "load_log", entries))
    files_before = list_data_files(lake.root)

    cli.main(["audit", "--lake-root", lake.root])
    assert "'ok': 1" in capsys.readouterr().out
    unhealthy_partitions = collect_tuples(
        lake.table(UNHEALTHY_PARTITIONS).read(),
        "substr(partition_key, 10, 1)",
        "difference",
        "health",
    )
    assert unhealthy_partitions == [
        ("B", 2, "unlogged"),
        ("C", 1, "surplus"),
        ("D", -3, "short"),
        ("E", -1, "missing"),
    ]
    assert all(
        folder.startswith(UNHEALTHY_PARTITIONS.folder)
        for folder in find_rewritten_folders(files_before, list_data_files(lake.root))
    )
