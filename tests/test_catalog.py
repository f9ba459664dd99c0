"""Tests for SQL catalog registration and partition pruning of lake tables."""

import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barhouse import cli
from barhouse.analytics.event_days import summarize_boards_on_event_days
from barhouse.lake.catalog import register_lake
from barhouse.lake.layouts import (
    ARCHIVED_MINUTE_BARS,
    INDEX_BARS,
    INSTRUMENTS,
    MINUTE_BARS,
)
from barhouse.lake.queries import read_minutes
from tests.support.build import make_bar, list_data_files, make_df, write_parquet
from tests.support.compare import get_physical_plan, collect_tuples


@pytest.fixture
def database() -> str:
    return f"lake_{uuid.uuid4().hex}"


def test_reregistering_discovers_new_tables_partitions_and_files(spark, lake, database):
    def write_bar(layout, day: int, close: float) -> None:
        rows = [make_bar(1, "1.SH", datetime(2024, 1, day, 9, 31), close, source="a")]
        lake.table(layout).overwrite(make_df(spark, "minute_feed", rows))

    def query_closes(table: str) -> list[tuple]:
        return collect_tuples(
            spark.sql(f"SELECT day(trade_date), close FROM {database}.{table}")
        )

    assert {"daily_bars", "minute_bars_5m", "ingestion_log"} < set(
        register_lake(spark, lake.root, database)
    )
    assert query_closes("minute_bars_1m") == [] and not Path(lake.root).exists()
    write_bar(ARCHIVED_MINUTE_BARS, 1, 1.0)
    write_bar(MINUTE_BARS, 2, 2.0)
    register_lake(spark, lake.root, database)
    assert (query_closes("archived_minute_bars"), query_closes("minute_bars_1m")) == (
        [(1, 1.0)],
        [(2, 2.0)],
    )
    write_bar(MINUTE_BARS, 2, 3.0)
    write_bar(MINUTE_BARS, 3, 4.0)
    register_lake(spark, lake.root, database)
    assert query_closes("minute_bars_1m") == [(2, 3.0), (3, 4.0)]

    for root, name in ((lake.root + "-other", database), (lake.root, "a; b")):
        with pytest.raises(ValueError, match="database"):
            register_lake(spark, root, name)


def test_event_day_join_uses_dynamic_partition_pruning(spark, lake, database):
    index_closes = {2: 101.0, 3: 75.0, 4: 125.0, 5: float("inf"), 8: 100.0}
    index_bars = [
        make_bar(0, "9.SH", date(2024, 1, day), close, pre_close=100.0)
        for day, close in index_closes.items()
    ]
    lake.table(INDEX_BARS).overwrite(make_df(spark, "daily_feed", index_bars))
    lake.table(INSTRUMENTS).overwrite(
        make_df(spark, "instruments", [{"symbol": "1.SH", "board": "main"}])
    )
    minute_bars = [
        make_bar(0, symbol, datetime(2024, 1, day, 9, minute), 10.0, open=open_price)
        for symbol, open_price in (("1.SH", 9.0), ("2.SZ", 11.0), ("3.SZ", 0.0))
        for day in (2, 3, 4, 5)
        for minute in (30, 31)
    ]
    minute_table = lake.table(MINUTE_BARS)
    minute_table.overwrite(make_df(spark, "minute_feed", minute_bars))
    for name in (
        name
        for name in list_data_files(minute_table.location)
        if "2024-01-03" not in name
    ):
        Path(minute_table.location, name).write_bytes(b"not parquet")

    register_lake(spark, lake.root, database)
    boards_df = summarize_boards_on_event_days(spark, database, "9.SH")
    assert "dynamicpruning" in get_physical_plan(boards_df)
    bar_time = datetime(2024, 1, 3, 9, 31)
    assert collect_tuples(boards_df) == [
        ("main", bar_time, -0.25, 1, 1, 0, 1000.0),
        ("unknown", bar_time, -0.25, 2, 0, 1, 2000.0),
    ]


def test_long_date_range_read_lists_only_matching_partitions(spark, lake, tmp_path):
    table = lake.table(MINUTE_BARS)
    start_time = datetime(2023, 1, 1, 9, 31)
    for bar_time in (start_time + timedelta(days=offset) for offset in range(240)):
        file = Path(
            table.location, f"trade_date={bar_time.date()}/exchange=SH/part-0.parquet"
        )
        write_parquet(file, "symbol string, time timestamp_ntz", [("1.SH", bar_time)])
    bars_df = read_minutes(
        table,
        start_time + timedelta(days=20),
        start_time + timedelta(days=219),
        ["1.SH"],
    )
    assert len(bars_df.inputFiles()) == bars_df.count() == 200

    query = "SELECT count(*) AS bars FROM lake.minute_bars_1m WHERE trade_date < '2023-02-01'"
    cli.main(
        [
            "sql",
            "--lake-root",
            lake.root,
            "--output-dir",
            str(tmp_path / "answer"),
            query,
        ]
    )
    assert pq.read_table(tmp_path / "answer").to_pylist() == [{"bars": 31}]
