"""Tests for reconciling the ingestion log and downstream tables after out-of-band table changes."""

from datetime import date, datetime

from barhouse import cli
from barhouse.jobs.derived_tables import refresh_resampled_minutes
from barhouse.jobs.log_repair import repair_log
from barhouse.jobs.minute_import import import_minute_files
from barhouse.lake.bookkeeping import import_external_log
from barhouse.lake.history import fold_history
from barhouse.lake.journal import Journal
from barhouse.lake.layouts import (
    ARCHIVED_MINUTE_BARS,
    DAILY_BARS,
    MINUTE_BARS,
    MINUTE_HISTORY,
    WATERMARKS,
    resampled_minute_bars,
)
from barhouse.quality.lake_health import audit_lake
from tests.support.build import (
    archive,
    list_data_files,
    make_df,
    find_rewritten_folders,
)
from tests.support.compare import collect_tuples

JAN, FEB = date(2024, 1, 31), date(2024, 2, 1)


def daily(spark, *bars: tuple):
    return make_df(spark, "symbol string, time date, close double", list(bars))


def minutes(spark, close: float, *times: datetime):
    return make_df(
        spark,
        "symbol string, time timestamp_ntz, close double",
        [("1.SH", time, close) for time in times],
    )


def test_each_change_type_is_logged_once_after_interrupted_repair(
    spark, lake, power_cut, capsys
):
    table = lake.table(DAILY_BARS)
    Journal(lake, DAILY_BARS).merge(
        "test",
        daily(
            spark,
            *((f"{n}.{exchange}", JAN, 1.0) for exchange in "ABC" for n in (1, 2)),
        ),
    )
    table.overwrite(
        daily(
            spark,
            ("1.B", JAN, 1.0),
            ("2.B", JAN, 9.0),
            ("1.C", JAN, 1.0),
            ("1.D", FEB, 1.0),
        )
    )
    files = list_data_files(table.location)

    with power_cut(Journal, "_append"):
        repair_log(spark, lake.root)
    findings = collect_tuples(
        repair_log(spark, lake.root),
        "substr(partition_key, 10, 1)",
        "finding",
        "new_rows",
        "removed_rows",
    )
    assert findings == [
        ("B", "altered", 0, 0),
        ("C", "shrunk", 0, 1),
        ("D", "grown", 1, 0),
    ]
    assert collect_tuples(audit_lake(spark, lake.root), "health") == [("ok",)] * 4
    assert collect_tuples(
        lake.table(WATERMARKS).read().filter("symbol IS NULL"), "date(last_time)"
    ) == [(FEB,)]

    cli.main(["repair-log", "--lake-root", lake.root])
    assert (
        capsys.readouterr().out == "{}\n" and list_data_files(table.location) == files
    )


def test_resampled_bars_refresh_after_repair_and_ignore_malformed_partition_keys(
    spark, lake
):
    morning = datetime(2024, 1, 2, 9, 31)
    midnight = datetime(2024, 1, 4, 23, 59)
    Journal(lake, MINUTE_BARS).merge("test", minutes(spark, 1.0, morning, midnight))
    refresh_resampled_minutes(lake, [5])
    resampled_table = lake.table(resampled_minute_bars(5))
    files_before = list_data_files(resampled_table.location)
    lake.table(MINUTE_BARS).overwrite(minutes(spark, 2.0, midnight))
    malformed_entry = {
        "table_name": MINUTE_BARS.name,
        "partition_key": "trade_date=soon",
        "new_rows": 3,
        "status": "ok",
    }
    import_external_log(
        lake,
        make_df(
            spark,
            "load_log",
            [malformed_entry | {"entry_id": 1, "ingested_at": morning}],
        ),
    )

    assert collect_tuples(repair_log(spark, lake.root), "finding", "removed_rows") == [
        ("altered", 0),
        ("shrunk", 3),
    ]
    refresh_resampled_minutes(lake, [5])
    assert collect_tuples(resampled_table.read(), "day(time)", "close") == [
        (2, 1.0),
        (5, 2.0),
    ]
    assert find_rewritten_folders(
        files_before, list_data_files(resampled_table.location)
    ) == {"trade_date=2024-01-05/exchange=SH"}


def test_imported_and_merged_bars_have_separate_digests_and_repair_propagates_to_history(
    spark, lake
):
    records = (f"1.SH,2024-01-0{day} 09:31:00,1" for day in (2, 3))
    import_minute_files(
        make_df(spark, "minute_archives", [archive(1, "a.zip", *records)]),
        lake,
        keep_history=True,
    )
    Journal(lake, MINUTE_BARS).merge(
        "test",
        minutes(spark, 5.0, *(datetime(2024, 1, 2, 9, minute) for minute in (31, 32))),
    )
    archive_table = lake.table(ARCHIVED_MINUTE_BARS)
    archive_table.overwrite(
        archive_table.read().filter("day(time) = 3").replace(1.0, 7.0, "open")
    )

    findings = collect_tuples(
        repair_log(spark, lake.root), "table_name", "partition_key", "finding"
    )
    assert findings == [
        (MINUTE_BARS.name, "trade_date=2024-01-03/exchange=SH", "altered")
    ]
    assert fold_history(lake).replaced == 1
    assert collect_tuples(lake.table(MINUTE_HISTORY).read(), "day(time)", "open") == [
        (2, 1.0),
        (3, 7.0),
    ]


def test_corrupted_history_is_restored_from_archives(spark, lake):
    records = (
        f"1.SH,2024-01-0{day} 09:{minute}:00,1" for day in (2, 3) for minute in (31, 32)
    )
    import_minute_files(
        make_df(spark, "minute_archives", [archive(1, "a.zip", *records)]),
        lake,
        keep_history=True,
    )
    history = lake.table(MINUTE_HISTORY)
    bars = collect_tuples(history.read())
    files_before = list_data_files(history.location)
    history.overwrite(history.read().filter("day(time) = 3 AND minute(time) = 31"))

    assert collect_tuples(repair_log(spark, lake.root), "table_name", "finding") == [
        (MINUTE_HISTORY.name, "shrunk")
    ]
    cli.main(["fold-history", "--lake-root", lake.root, "--in-full"])
    assert (
        collect_tuples(history.read()) == bars
        and collect_tuples(audit_lake(spark, lake.root), "health") == [("ok",)] * 4
    )
    assert find_rewritten_folders(files_before, list_data_files(history.location)) == {
        "trade_date=2024-01-03/exchange=SH"
    }


def test_empty_lake_needs_no_repair(spark, lake):
    assert repair_log(spark, lake.root).isEmpty()
