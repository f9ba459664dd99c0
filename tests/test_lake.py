"""Tests for table layout, merge, recovery, compaction and reads."""

import re
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barhouse.errors import LayoutError
from barhouse.lake import bookkeeping, queries
from barhouse.lake.compaction import append_loads, compact, describe_parts
from barhouse.lake.distribution import Written
from barhouse.lake.layouts import (
    ARCHIVED_MINUTE_BARS,
    DAILY_BARS,
    INGESTION_LOG,
    MINUTE_BARS,
    WATERMARKS,
)
from barhouse.lake.recovery import STAGING_PREFIX
from barhouse.lake.table import ROW_GROUP_ROWS, Table
from tests.support.build import make_bar, list_data_files, make_df
from tests.support.compare import get_physical_plan, collect_tuples

JAN = date(2024, 1, 31)
FEB = date(2024, 2, 1)
MAR = date(2024, 3, 1)
FIRST_BAR_TIME = datetime(2024, 1, 2, 9, 31)


def daily(spark, *rows):
    return make_df(spark, "daily_feed", [make_bar(*row) for row in rows])


def make_minute_rows(spark, count: int):
    """Generate distinct, unsorted minute bars for one day, with two thirds on one exchange."""
    return spark.range(count).selectExpr(
        "concat(pmod(id * 7919, 97), IF(pmod(id, 3) = 0, '.SZ', '.SH')) AS symbol",
        f"timestampadd(MILLISECOND, id, TIMESTAMP_NTZ '{FIRST_BAR_TIME}') AS time",
        "rand(1) AS close",
        "string(pmod(id, 4)) AS source",
    )


def read_keys_by_file(table, partition_path: str = "") -> list[list[tuple]]:
    files = (
        pq.ParquetFile(Path(table.location, name)).read()
        for name in list_data_files(table.location)
        if partition_path in name
    )
    return sorted(
        list(zip(file["symbol"].to_pylist(), file["time"].to_pylist()))
        for file in files
    )


def assert_sorted_and_disjoint(keys_by_file: list[list[tuple]]) -> None:
    assert all(
        prev_key < next_key
        for prev_key, next_key in pairwise(key for keys in keys_by_file for key in keys)
    )


def test_daily_bars_are_partitioned_by_exchange_and_month(spark, lake):
    table = lake.table(DAILY_BARS)
    assert table.overwrite(
        daily(spark, (1, "1.SH", JAN), (2, "2.SH", JAN), (3, "3.sz", MAR))
    ) == Written(3, 2)
    partition_paths = sorted(
        str(Path(name).parent) for name in list_data_files(lake.root)
    )
    assert partition_paths == [
        f"curated/daily_bars/exchange={exchange}/year=2024/month={month}"
        for exchange, month in (("SH", "01"), ("sz", "03"))
    ]
    assert collect_tuples(table.read(), "month") == [("01",), ("01",), ("03",)]


def test_files_are_sorted_and_snappy_compressed_with_bounded_row_groups(spark, lake):
    table = lake.table(MINUTE_BARS)
    table.overwrite(make_minute_rows(spark, 210_000))
    (name,) = (
        name for name in list_data_files(table.location) if "exchange=SH" in name
    )
    metadata = pq.read_metadata(Path(table.location, name))
    assert [metadata.row_group(n).num_rows for n in range(metadata.num_row_groups)] == [
        ROW_GROUP_ROWS,
        8_928,
    ]
    assert metadata.row_group(0).column(0).compression == "SNAPPY"
    assert_sorted_and_disjoint(read_keys_by_file(table, "exchange=SH"))


def test_part_files_are_consecutive_and_filled_to_part_size(spark, lake, many_tasks):
    table = lake.table(MINUTE_BARS)
    table.overwrite(make_minute_rows(spark, 1_575), part_size=100)
    parts = collect_tuples(
        describe_parts(table).filter("exchange = 'SH'"), "part_no", "row_count"
    )
    assert parts == list(enumerate([100] * 10 + [50]))
    assert_sorted_and_disjoint(read_keys_by_file(table, "exchange=SH"))
    with pytest.raises(ValueError, match="part_size"):
        table.overwrite(make_minute_rows(spark, 1), part_size=0)


@pytest.mark.parametrize("part_size", [1, 4, 7])
def test_part_files_split_within_and_between_symbols_without_checkpointing_bars(
    spark, lake, monkeypatch, part_size
):
    checkpoint = type(spark.range(0)).checkpoint
    checkpointed_columns = []
    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or checkpoint(df),
    )
    counts = {"1.SH": 4, "2.SH": 17, "3.SH": 1, "4.SH": 6}
    bars = [
        make_bar(0, symbol, FIRST_BAR_TIME + timedelta(seconds=n))
        for symbol, count in counts.items()
        for n in range(count)
    ]
    table = lake.table(MINUTE_BARS)
    table.overwrite(make_df(spark, "minute_feed", bars), part_size=part_size)
    assert [len(keys) for keys in read_keys_by_file(table)] == [part_size] * (
        28 // part_size
    ) and "close" not in checkpointed_columns
    assert_sorted_and_disjoint(read_keys_by_file(table))


def test_merge_splits_skewed_partition_by_key_range(spark, lake):
    table = lake.table(replace(MINUTE_BARS, rows_per_file=500))
    table.merge(make_minute_rows(spark, 2_000))
    assert table.merge(
        make_minute_rows(spark, 3_000).selectExpr("symbol", "time", "7.0 AS close")
    ) == Written(3_000, 2)
    assert collect_tuples(table.read().groupBy("close").count()) == [(7.0, 3_000)]
    keys_by_file = read_keys_by_file(table, "exchange=SH")
    assert len(keys_by_file) >= 4
    assert_sorted_and_disjoint(keys_by_file)


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, lake):
    table = lake.table(DAILY_BARS)
    table.merge(
        daily(
            spark,
            (5, "1.SH", JAN),
            (6, "1.SH", FEB),
            (7, "2.SH", FEB),
            (8, "3.SZ", FEB),
        )
    )
    files_before = list_data_files(table.location)
    for _ in range(2):
        assert table.merge(
            daily(spark, (1, "1.SH", FEB, None), (2, "0.SH", FEB, 3.0))
        ) == Written(2, 1)
        assert collect_tuples(table.read(), "seq", "close") == [
            (1, None),
            (2, 3.0),
            (5, 10.0),
            (7, 10.0),
            (8, 10.0),
        ]
    assert [
        Path(name).parent.parts
        for name in files_before - list_data_files(table.location)
    ] == [("exchange=SH", "year=2024", "month=02")]
    assert_sorted_and_disjoint(read_keys_by_file(table, "SH/year=2024/month=02"))


def test_merge_does_not_replace_newer_version_with_older(spark, lake):
    table = lake.table(DAILY_BARS)
    for seq in (2, 3, 1):
        table.merge(daily(spark, (seq, "1.SH", JAN)), newest_by=["seq"])
    assert collect_tuples(table.read(), "seq") == [(3,)]


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = lake.table(DAILY_BARS)
    table.merge(daily(spark, (1, "1.SH", JAN), (2, "1.SH", FEB)))
    updates_df = table.conform(
        daily(spark, (3, "1.SH", JAN), (4, "1.SH", FEB))
    ).repartition(4, "month")
    with pytest.raises(Exception, match="executor lost"):
        table.write(
            updates_df.filter(
                "IF(seq = 4 AND rand() < 2, raise_error('executor lost'), true)"
            ),
            "overwrite",
        )
    assert collect_tuples(table.read(), "seq") == [(1,), (2,)]


def test_merge_recovers_from_interrupted_partition_swap(spark, lake):
    table = lake.table(DAILY_BARS)
    corrections_df = daily(spark, (3, "2.SH", JAN))
    table.merge(daily(spark, (1, "1.SH", JAN), (2, "1.SH", FEB)))
    table.merge(corrections_df)

    # Simulate a crash mid-commit: January's old files are deleted and its new files are still staged.
    january_dir = Path(table.location, "exchange=SH/year=2024/month=01")
    write_id = re.search(r"part-\d+-([\w-]+)\.", next(january_dir.glob("part-*")).name)[
        1
    ]
    staging_dir = Path(table.location, STAGING_PREFIX + write_id)
    (staging_dir / "exchange=SH/year=2024").mkdir(parents=True)
    january_dir.rename(staging_dir / "exchange=SH/year=2024/month=01")
    (staging_dir / "_SUCCESS").touch()

    table.merge(corrections_df)
    assert collect_tuples(table.read(), "seq") == [(1,), (2,), (3,)]


def test_empty_input_writes_nothing(spark, lake):
    table = lake.table(DAILY_BARS)
    assert table.merge(daily(spark)) == table.overwrite(daily(spark)) == Written(0, 0)
    assert not Path(lake.root).exists()
    assert table.read().isEmpty()
    assert compact(table).isEmpty()


def test_different_layouts_cannot_share_a_location(spark, lake):
    lake.table(MINUTE_BARS).overwrite(make_minute_rows(spark, 3))
    with pytest.raises(LayoutError):
        Table(spark, lake.table(MINUTE_BARS).location, ARCHIVED_MINUTE_BARS).append(
            make_minute_rows(spark, 3)
        )
    assert lake.table(ARCHIVED_MINUTE_BARS).location == lake.location(
        "curated/minute_bars_1m_archived"
    )


def test_compaction_preserves_rows_and_is_idempotent(spark, lake):
    table = lake.table(MINUTE_BARS)
    df = make_minute_rows(spark, 300)
    append_loads(table, df.union(df).filter("symbol LIKE '%.SH'"), load=["source"])
    table.append(df.filter("symbol LIKE '%.SZ'"))
    rows_before = collect_tuples(table.read())
    sz_files = {name for name in list_data_files(table.location) if "SZ" in name}

    assert collect_tuples(
        compact(table), "exchange", "files_before", "files_after"
    ) == [("SH", 4, 1), ("SZ", 1, 1)]
    assert collect_tuples(table.read()) == rows_before
    assert all(keys == sorted(keys) for keys in read_keys_by_file(table))
    files = list_data_files(table.location)
    assert len(files) == 2 and sz_files < files
    compact(table)
    assert list_data_files(table.location) == files


def test_compaction_splits_a_large_partition(spark, lake):
    table = lake.table(MINUTE_BARS)
    append_loads(
        table,
        make_minute_rows(spark, 60_000).filter("symbol LIKE '%.SH'"),
        load=["int(close * 40)"],
    )
    ((num_files_before, num_files_after),) = collect_tuples(
        compact(table, smallest_file_bytes=60_000), "files_before", "files_after"
    )
    assert num_files_before == 40 and 3 <= num_files_after <= 10
    assert table.read().count() == 40_000
    assert_sorted_and_disjoint(read_keys_by_file(table))
    files = list_data_files(table.location)
    compact(table, smallest_file_bytes=60_000)
    assert list_data_files(table.location) == files


def corrupt_files_outside_partitions(table, *partition_paths: str) -> None:
    """Corrupt all files outside the given partitions so that reads fail unless they prune those files."""
    for name in list_data_files(table.location):
        if not name.startswith(partition_paths):
            Path(table.location, name).write_bytes(b"not parquet")


def test_daily_readers_prune_partitions(spark, lake):
    table = lake.table(DAILY_BARS)
    days = [date(2023, 1, 31), date(2023, 12, 30), date(2023, 12, 31), JAN, FEB]
    table.overwrite(
        daily(
            spark,
            *((0, symbol, day) for symbol in ("1.SH", "2.SH", "3.SZ") for day in days),
        )
    )
    assert queries.read_month(table, 2024, 1).count() == 3
    corrupt_files_outside_partitions(
        table, "exchange=SH/year=2023/month=12", "exchange=SH/year=2024/month=01"
    )

    history_df = queries.read_days(
        table, date(2023, 12, 31), JAN, symbols=["1.SH", "no exchange"]
    )
    assert collect_tuples(history_df, "symbol", "time") == [
        ("1.SH", date(2023, 12, 31)),
        ("1.SH", JAN),
    ]
    assert re.search(
        r"PushedFilters: \[[^\]]*In\(symbol", get_physical_plan(history_df)
    )
    assert collect_tuples(
        queries.read_month(table, 2024, 1, exchanges=["SH"]), "symbol"
    ) == [("1.SH",), ("2.SH",)]


def test_minute_readers_prune_partitions(spark, lake):
    table = lake.table(MINUTE_BARS)
    times = [
        FIRST_BAR_TIME + timedelta(days=day, minutes=minute)
        for day in range(3)
        for minute in range(2)
    ]
    table.overwrite(
        make_df(
            spark,
            "minute_feed",
            [
                make_bar(0, symbol, time)
                for symbol in ("1.SH", "3.SZ")
                for time in times
            ],
        )
    )
    corrupt_files_outside_partitions(
        table, "trade_date=2024-01-02/exchange=SH", "trade_date=2024-01-03/exchange=SH"
    )

    bars_df = queries.read_minutes(
        table, datetime(2024, 1, 2, 1, 32, tzinfo=UTC), times[2], symbols=["1.SH"]
    )
    assert collect_tuples(bars_df, "bar_minute_key") == [
        ("202401020932",),
        ("202401030931",),
    ]
    assert collect_tuples(
        queries.read_trade_day(table, date(2024, 1, 3), ["SH"]), "time"
    ) == [(times[2],), (times[3],)]


def test_ingestion_log_and_watermarks_handle_reruns_and_late_loads(spark, lake):
    initial_load = {
        DAILY_BARS: daily(spark, (1, "1.SH", FEB), (2, "2.SH", JAN), (3, None, JAN))
    }
    for _ in range(2):
        bookkeeping.update_ingestion_log(lake, initial_load)
    assert collect_tuples(lake.table(INGESTION_LOG).read(), "status", "row_count") == [
        ("ok", 1),
        ("ok", 1),
        ("rejected", 1),
    ]
    bookkeeping.update_ingestion_log(
        lake, {DAILY_BARS: daily(spark, (4, "1.SH", date(2024, 1, 2)))}
    )
    january_df = bookkeeping.summarize_ingestion_log(lake).filter(
        "partition_key LIKE '%month=01'"
    )
    assert collect_tuples(
        january_df, "row_count", "day(min_time)", "day(max_time)"
    ) == [(2, 2, 31)]

    bookkeeping.update_watermarks(lake, initial_load)
    bookkeeping.update_watermarks(
        lake, {DAILY_BARS: daily(spark, (4, "1.SH", JAN), (5, "3.SH", MAR))}
    )
    watermarks = collect_tuples(lake.table(WATERMARKS).read(), "symbol", "days_behind")
    assert watermarks == [(None, 0), ("1.SH", 29), ("2.SH", 30), ("3.SH", 0)]
