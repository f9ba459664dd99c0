"""Tests for task distribution when importing many minute archives. All archives are synthetic."""

import re
from itertools import product
from pathlib import Path

from barhouse.jobs.minute_import import import_minute_files, read_minute_records
from barhouse.lake import small_partitions
from barhouse.lake.archive_store import ArchiveStore
from barhouse.lake.bookkeeping import read_ingestion_log
from barhouse.lake.journal import compute_partition_digests
from barhouse.sources import records
from barhouse.sources.deliveries import MINUTE_FILES
from tests.support.build import (
    archive,
    make_delivery,
    make_df,
    write_parquet,
    make_zip_bytes,
)
from tests.support.compare import get_physical_plan, collect_tuples


def deliveries(spark, *archives):
    return make_df(spark, "minute_archives", list(archives))


def assert_equal_rows(actual, expected) -> None:
    assert sorted(map(repr, actual.select(expected.columns).collect())) == sorted(
        map(repr, expected.collect())
    )


def test_task_count_scales_with_archives_without_hash_aggregation(spark, monkeypatch):
    num_tasks = 2 * spark.sparkContext.defaultParallelism + 9
    archives = [
        archive(number, f"{number}.zip", "1.SH,2024-01-02 09:31:00,1")
        for number in range(num_tasks)
    ]
    monkeypatch.setattr(
        records, "PACKED_BYTES_PER_TASK", archives[0]["size_bytes"], raising=False
    )
    deduplicated_df = read_minute_records(deliveries(spark, *archives))
    assert "HashAggregate" not in get_physical_plan(deduplicated_df)
    assert (
        deduplicated_df.rdd.getNumPartitions() == deduplicated_df.count() == num_tasks
    )


def test_small_and_large_archives_are_deduplicated_identically(spark):
    bar = "1.SH,2024-01-02 09:31:00"
    invalid_line = "1.SH,never,1"
    members = {
        "b.csv": f"s,t,o\n{bar},1\n{invalid_line}\n{invalid_line}\n{bar}.5,2\n",
        "a.csv": f"s,t,o\n {bar},--\n{bar},3,4\n",
    }
    small = make_zip_bytes(members)
    large = make_zip_bytes(members | {"padding.txt": "x"})
    duplicates = [make_delivery(1, "a.zip", small)] * 2
    unreadable = make_delivery(3, "c.zip", b"")
    files_df = deliveries(
        spark,
        *duplicates,
        make_delivery(2, "a.zip", small),
        make_delivery(1, "b.zip", large),
        unreadable,
    )
    deduplicated_df = records.read_deduplicated_minutes(files_df, len(small))
    assert_equal_rows(
        deduplicated_df,
        records.deduplicate_records(
            records.read_records(files_df, MINUTE_FILES), MINUTE_FILES
        ),
    )
    valid_rows = collect_tuples(
        records.valid_records(deduplicated_df), "path", "file_id", "copies", "open"
    )
    assert valid_rows == [
        ("a.zip", 1, 6, None),
        ("a.zip", 2, 3, None),
        ("b.zip", 1, 3, None),
    ]


def test_number_parsing_is_independent_of_adjacent_cells(spark):
    cells = [
        "".join(chars)
        for length in range(4)
        for chars in product("01.-ed", repeat=length)
    ] + ["0x1p3", "١"]
    lines = [
        f"1.SH,2024-01-02 09:31:00,{cell},{adjacent_cell}"
        for adjacent_cell in ("1", "--")
        for cell in cells
    ]
    parsed_df = records.read_records(
        deliveries(spark, archive(1, "a.zip", *lines)), MINUTE_FILES
    )
    expected = [
        (
            float(cell)
            if re.fullmatch(r"-?([01]+\.?[01]*|\.[01]+)(e[01])?", cell)
            else None
        )
        for cell in cells
    ]
    assert [
        number for _, number in collect_tuples(parsed_df, "record_no", "open")
    ] == expected * 2


def test_small_files_are_read_in_few_tasks_without_driver_side_listing(spark, lake):
    store = ArchiveStore(lake)
    cores = spark.sparkContext.defaultParallelism
    partition_dir = Path(store.table.location, "trade_date=2024-01-02", "exchange=SH")
    for number in range(100 * cores):
        write_parquet(
            partition_dir / f"source={number}" / "part-0.parquet",
            "symbol string",
            [("1.SH",)],
        )
    bars_df = store.read()
    assert bars_df.rdd.getNumPartitions() <= 2 * cores and not bars_df.inputFiles()
    assert collect_tuples(bars_df, "int(source)") == [
        (number,) for number in range(100 * cores)
    ]


def test_small_file_reader_matches_spark_reader(spark, lake):
    exchanges = ("SH", "S/x=%41+", "a b", "[03]*", "__HIVE_DEFAULT_PARTITION__")
    edge_case_lines = [
        f"1.{exchange},2024-03-10 02:30:00,nan,-inf," for exchange in exchanges
    ]
    bulk_lines = [
        f"{number}.SZ,9999-12-31 23:59:59,{number}" for number in range(25_000)
    ]
    initial_archives = (
        archive(1, "主板.zip", *edge_case_lines),
        archive(2, "long.zip", *bulk_lines),
        archive(3, "a.zip", "1.SH,2024-01-02 09:31:00"),
    )
    import_minute_files(deliveries(spark, *initial_archives), lake, part_size=21_000)
    import_minute_files(
        deliveries(spark, archive(4, "a.zip", "1.SH,2024-01-03 09:31:00,2")), lake
    )
    table = ArchiveStore(lake).table
    partition_dir = Path(
        table.location, "trade_date=2024-01-04", "exchange=SH", "source=03"
    )
    for name in ("part-0", ".draft", "_index", "part-1._COPYING_"):
        write_parquet(
            partition_dir / name,
            "note string, Open double, symbol string",
            [("x", 1.0, "1.SH")],
        )
    (partition_dir / "part-2").touch()
    actual = small_partitions.read_many(table)
    expected = table.read()
    assert (
        actual.schema == expected.schema
        and actual.count() == len(edge_case_lines) + len(bulk_lines) + 2
    )
    assert_equal_rows(actual, expected)
    assert (
        small_partitions.read_many(table, small_file_bytes=1).inputFiles()
        and not actual.inputFiles()
    )


def test_initial_import_logs_bar_duplicated_across_archives_once(spark, lake):
    bar = "1.SH,2024-01-02 09:31:00"
    archives = (
        archive(2, "a.zip", f"{bar},1"),
        archive(2, "b.zip", f"{bar},2"),
        archive(1, "c.zip", f"{bar},3"),
    )
    import_minute_files(deliveries(spark, *archives), lake)
    ((digest, row_count),) = collect_tuples(
        compute_partition_digests(ArchiveStore(lake).table, []),
        "found_digest",
        "found_rows",
    )
    assert collect_tuples(
        read_ingestion_log(lake), "row_count", "new_rows", "stored_rows", "digest"
    ) == [(1, 1, row_count, digest)]
