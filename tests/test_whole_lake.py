"""Integration tests for multiple jobs sharing one lake. The corrupt archives and replies are synthetic."""

import math
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barhouse import cli
from barhouse.jobs.feed_merge import apply_corrections, publish_feed
from barhouse.jobs.lake_build import build_lake
from barhouse.jobs.legacy_migration import migrate_daily_table
from barhouse.jobs.minute_import import import_minute_files
from barhouse.jobs.replay import replay_minutes
from barhouse.jobs.reply_loads import land_replies
from barhouse.jobs.vendor_resolution import (
    select_consensus_bars,
    get_latest_vendor_bars,
)
from barhouse.lake.journal import Journal
from barhouse.lake.layouts import (
    DAILY_BARS,
    INGESTION_LOG,
    MINUTE_BARS,
    UNMIGRATED_ROWS,
    WATERMARKS,
)
from barhouse.lake.queries import read_all_minutes
from tests.support.build import (
    archive,
    make_bar,
    make_csv_text,
    make_df,
    reply,
    make_zip_bytes,
)
from tests.support.compare import collect_tuples

A = "600000.SH"


def at(minute: int) -> datetime:
    return datetime(2024, 1, 2, 9, minute)


@pytest.mark.parametrize("archives_first", [True, False])
def test_read_all_minutes_merges_imported_replayed_and_published_bars(
    spark, lake, capsys, archives_first
):
    def import_archives():
        archives_df = make_df(
            spark,
            "minute_archives",
            [archive(1, "a.zip", *(f"{A},{at(n)},1" for n in (31, 32, 33)))],
        )
        import_minute_files(archives_df, lake, part_size=1)

    def replay_and_publish():
        bars_by_symbol = {A: [{"time": str(at(n)), "open": 2} for n in (32, 33, 34)]}
        land_replies(
            make_df(spark, "market_replies", [reply(900, bars_by_symbol, period="1m")]),
            lake,
        )
        replay_minutes(spark, lake.location("raw"), lake.root)
        publish_feed(
            make_df(spark, "minute_feed", [make_bar(5, A, at(33), 3.0, source="desk")]),
            lake,
            MINUTE_BARS,
        )

    for load in (import_archives, replay_and_publish)[:: 1 if archives_first else -1]:
        load()
    cli.main(["compact", "--lake-root", lake.root, "--table", "minute_bars_1m"])
    assert "{'files_before': 3, 'files_after': 1}" in capsys.readouterr().out
    assert collect_tuples(
        read_all_minutes(lake), "minute(time)", "open", "feed", "origin", "feed_count"
    ) == [
        (31, 1, "archive", "a.zip", 1),
        (32, 2, "reply", "vendor_a", 2),
        (33, 3, "staged", "desk", 3),
        (34, 2, "reply", "vendor_a", 1),
    ]
    assert collect_tuples(read_all_minutes(lake, at(31), at(32), [A]), "open") == [
        (1,),
        (2,),
    ]
    totals_df = (
        lake.table(INGESTION_LOG)
        .read()
        .groupBy("table_name")
        .sum("row_count", "new_rows")
    )
    assert collect_tuples(totals_df) == [
        ("minute_bars_1m", 7, 4),
        ("minute_history", 3, 3),
    ]


def test_interrupted_build_resumes_without_double_counting(
    spark, lake, tmp_path, monkeypatch
):
    file_contents = {
        "daily/a.zip": make_zip_bytes(
            {"a.csv": make_csv_text(f"{A},2024-01-02,1", f"{A},2024-01-03,1")}
        ),
        "index/_a.csv": make_csv_text("1.SH,2024-02-01,1").encode(),
        "minute/a.zip": make_zip_bytes({"a.csv": make_csv_text(f"{A},{at(31)},1")}),
        "minute/b.zip": make_zip_bytes(
            {"a.csv": make_csv_text(f"{A},{at(31)},1", f"{A},{at(32)},1")}
        ),
        "minute/empty.zip": b"",
    }
    for name, content in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    valid_reply = reply(1, {A: [{"time": "20240101"}, {"time": "20240102"}]})
    replies_df = make_df(spark, "market_replies", [valid_reply, reply(2, "{")])

    def run_build():
        return build_lake(
            spark,
            *(str(tmp_path / name) for name in ("daily", "index", "minute")),
            replies_df,
            lake.root,
        )

    original_finished = Journal._finished

    def fail_before_logging_replies(journal, *args):
        if journal.load_no == 2:
            raise OSError("power cut")
        return original_finished(journal, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Journal, "_finished", fail_before_logging_replies)
        run_build()
    assert run_build().minute.skipped == 2
    assert run_build().replies is None

    log_df = lake.table(INGESTION_LOG).read()
    assert collect_tuples(
        log_df.filter("status = 'ok'"),
        "source",
        "row_count",
        "new_rows",
        "day(min_time)",
        "watermark",
    ) == [
        ("daily_files", 2, 2, 2, datetime(2024, 1, 3)),
        ("index_files", 1, 1, 1, datetime(2024, 2, 1)),
        ("minute_files", 2, 2, 2, at(32)),
        ("replies", 2, 1, 1, datetime(2024, 1, 3)),
    ]
    assert collect_tuples(log_df.filter("status = 'failed'"), "source") == [
        ("empty.zip",),
        ("vendor_a",),
    ]
    assert lake.table(WATERMARKS).read().filter("symbol IS NULL").count() == 3


def test_reapplying_corrections_preserves_replaced_flag(spark, lake):
    publish_feed(
        make_df(spark, "daily_feed", [make_bar(9, A, date(2024, 1, 2))]),
        lake,
        DAILY_BARS,
    )
    for _ in range(2):
        apply_corrections(
            make_df(
                spark, "daily_feed", [make_bar(n, A, date(2024, 1, n)) for n in (2, 3)]
            ),
            lake,
            "{fix}",
        )
        assert collect_tuples(lake.table(DAILY_BARS).read(), "seq", "replaced") == [
            (2, True),
            (3, False),
        ]
    assert collect_tuples(
        lake.table(INGESTION_LOG).read(), "load_no", "row_count", "new_rows"
    ) == [(1, 1, 1), (2, 2, 1)]


def test_consensus_uses_majority_vote_and_breaks_ties_by_vendor_priority(spark):
    closes_by_vendor = {"a": [1, 1, "nan"], "b": [2, 2, "nan"], "c": [2, 3, 5]}
    replies = [
        reply(
            reply_id,
            {A: {"time": ["20240101", "20240102", "20240103"], "close": closes}},
            vendor=vendor,
        )
        for reply_id, (vendor, closes) in enumerate(closes_by_vendor.items())
    ]
    vendor_bars_df = get_latest_vendor_bars([make_df(spark, "market_replies", replies)])
    columns = ("day(time)", "vendor", "support")
    assert collect_tuples(
        select_consensus_bars(vendor_bars_df), *columns, "overruled"
    ) == [(1, "b", 2, True), (2, "a", 1, True), (3, "c", 1, False)]
    assert collect_tuples(
        select_consensus_bars(vendor_bars_df, ["b", "c"]), *columns
    ) == [(1, "b", 2), (2, "b", 1), (3, "c", 1)]


def test_legacy_migration_detects_schema_per_file(spark, lake, tmp_path, capsys):
    null_doubles = pa.array([None], pa.float64())
    columns_by_month = {
        "01": {
            "symbol": [A],
            "exchange": ["SH"],
            "time": ["2020-01-02"],
            "amount": null_doubles,
            "openInterest": [4.0],
        },
        "02": {
            "symbol": [A, A, A, "600000"],
            "time": ["2020-02-03", "2020/02/03", "2020-02-30", "2020-02-03"],
            "turnover": [1.0, 2.0, 3.0, math.nan],
            "is_paused": [0.0, 1.0, 0.0, 0.0],
        },
        "03": {"symbol": [A], "time": ["2020-03-02"], "turnover": null_doubles},
        "04": {"symbol": [A], "time": ["2020-04-01"]},
    }
    for month, columns in columns_by_month.items():
        partition_dir = (
            tmp_path / f"old/curated/daily_bars/exchange=SH/year=2020/month={month}"
        )
        partition_dir.mkdir(parents=True)
        pq.write_table(pa.table(columns), partition_dir / "data.parquet")
    legacy_files = {
        path: path.read_bytes()
        for path in Path(tmp_path, "old").rglob("*")
        if path.is_file()
    }

    reconciliation_df = migrate_daily_table(spark, str(tmp_path / "old"), lake.root)
    assert [row[1:] for row in collect_tuples(reconciliation_df)] == [
        (1, 1, 0),
        (4, 1, 3),
        (1, 1, 0),
        (1, 0, 1),
    ]
    cli.main(
        ["migrate-daily", "--old-root", str(tmp_path / "old"), "--lake-root", lake.root]
    )
    assert (
        "{'rows_read': 7, 'rows_written': 3, 'rows_set_aside': 4}"
        in capsys.readouterr().out
    )
    assert collect_tuples(
        lake.table(DAILY_BARS).read(),
        "month",
        "source",
        "amount",
        "open_interest",
        "suspended",
    ) == [
        ("01", "service", None, 4, None),
        ("02", "archive", 2, None, True),
        ("03", "archive", None, None, None),
    ]
    assert collect_tuples(lake.table(UNMIGRATED_ROWS).read(), "reason") == [
        ("layout",),
        ("repeated",),
        ("symbol",),
        ("time",),
    ]
    assert {
        path: path.read_bytes()
        for path in Path(tmp_path, "old").rglob("*")
        if path.is_file()
    } == legacy_files
    with pytest.raises(ValueError, match="root of its own"):
        migrate_daily_table(spark, lake.root, lake.root + "/")
