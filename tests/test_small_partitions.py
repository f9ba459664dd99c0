"""Test writing minute archives to many small partitions, using synthetic archives."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from barhouse.jobs.minute_import import import_minute_files
from barhouse.lake.archive_store import ArchiveStore
from barhouse.lake.small_partitions import fill_empty_folders
from barhouse.streaming.publishing import publish_minute_archives
from barhouse.streaming.runner import read_staging
from tests.support.build import archive, list_data_files, make_df, write_parquet
from tests.support.compare import collect_tuples


def read_open_prices_by_file(lake) -> list[tuple[list[float], bool]]:
    """Return each non-empty file's open prices in stored order, and whether PyArrow wrote the file."""
    location = ArchiveStore(lake).table.location
    files = [pq.ParquetFile(Path(location, name)) for name in list_data_files(location)]
    files = [file for file in files if file.metadata.num_rows]
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "SNAPPY"
    }
    assert all(file.schema_arrow.equals(files[0].schema_arrow) for file in files)
    return sorted(
        (file.read()["open"].to_pylist(), "arrow" in file.metadata.created_by)
        for file in files
    )


def record(symbol: str, day: int, minute: int, price: int) -> str:
    return f"{symbol},2024-01-0{day} 09:{minute}:00,{price}"


def test_stream_uses_partition_overwrite_only_for_non_empty_partitions(spark, lake):
    first_batch = [
        archive(1, "a.zip", record("1.SH", 2, 31, 1), record("1.SH", 3, 31, 2)),
        archive(
            3,
            "b.zip",
            record("2.SH", 2, 31, 5),
            record("1.SH", 2, 32, 4),
            record("1.SH", 2, 31, 3),
        ),
    ]
    second_batch = [
        archive(4, "a.zip", record("1.SH", 2, 32, 6), record("1.SH", 4, 31, 7)),
        archive(2, "b.zip", record("1.SH", 5, 31, 8)),
    ]
    staging_dir = lake.location("staging/minute_archives")
    for batch_id, deliveries in enumerate((first_batch, second_batch)):
        write_parquet(
            Path(staging_dir, f"{batch_id}.parquet"), "minute_archives", deliveries
        )
        publish_minute_archives(
            read_staging(spark, staging_dir, "minute_archives"), lake
        ).awaitTermination()
    assert read_open_prices_by_file(lake) == [
        ([3, 4, 5], True),
        ([6], False),
        ([7], True),
    ]
    actual = collect_tuples(
        ArchiveStore(lake).read(),
        "open",
        "file_id",
        "day(trade_date)",
        "hour(time)",
        "minute(time)",
    )
    assert actual == [
        (3, 3, 2, 9, 31),
        (4, 3, 2, 9, 32),
        (5, 3, 2, 9, 31),
        (6, 4, 2, 9, 32),
        (7, 4, 4, 9, 31),
    ]


def test_retried_task_overwrites_only_its_own_files(tmp_path):
    write_parquet(tmp_path / "day=3" / "part-old", "open double", [(9.0,)])
    arrow_table = pa.table(
        {
            "_folder": ["day=1", "day=2", "day=2", "day=3", "day=../4"],
            "open": [1.0, 2.0, 3.0, 4.0, 5.0],
        }
    )
    for _ in range(2):
        unwritten_batches = fill_empty_folders(
            arrow_table.to_batches(2), tmp_path, "day=[0-9]+", "part-new"
        )
        assert pa.Table.from_batches(unwritten_batches)["_folder"].to_pylist() == [
            "day=3",
            "day=../4",
        ]
        prices_by_file = {
            name: pq.ParquetFile(tmp_path / name).read()["open"].to_pylist()
            for name in list_data_files(tmp_path)
        }
        assert prices_by_file == {
            "day=1/part-new": [1],
            "day=2/part-new": [2, 3],
            "day=3/part-old": [9],
        }
        assert sorted(path.name for path in tmp_path.iterdir()) == [
            "day=1",
            "day=2",
            "day=3",
        ]


def test_import_uses_spark_writer_only_for_large_or_special_character_partitions(
    spark, lake
):
    deliveries = [
        archive(
            1,
            "主板 1.zip",
            record("1.SH", 2, 32, 2),
            record("1.SH", 2, 31, 1),
            record("1.S/x=%", 2, 31, 3),
        ),
        archive(
            2,
            "large.zip",
            *(record("1.SH", 2, 30 + price, price) for price in (6, 5, 4)),
        ),
    ]
    assert (
        import_minute_files(
            make_df(spark, "minute_archives", deliveries), lake, part_size=2
        ).files_written
        == 4
    )
    assert read_open_prices_by_file(lake) == [
        ([1, 2], True),
        ([3], False),
        ([4, 5], False),
        ([6], False),
    ]
    counts_df = ArchiveStore(lake).read().groupBy("path", "exchange").count()
    assert collect_tuples(counts_df) == [
        ("large.zip", "SH", 3),
        ("主板 1.zip", "S/x=%", 1),
        ("主板 1.zip", "SH", 2),
    ]
