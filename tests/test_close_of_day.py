"""Tests for the minute stream that publishes each trading day after its cutoff."""

from datetime import date, datetime, time
from pathlib import Path

from barhouse import cli
from barhouse.lake.journal import Journal
from barhouse.lake.layouts import (
    MINUTE_BARS,
    UNPUBLISHED_MINUTES,
    resampled_minute_bars,
)
from barhouse.lake.table import Table
from barhouse.streaming.close_of_day import (
    build_closing_report,
    get_last_closed_day,
    publish_after_close,
)
from barhouse.streaming.runner import read_staging
from tests.support.build import (
    make_bar,
    list_data_files,
    find_rewritten_folders,
    write_parquet,
)
from tests.support.compare import collect_tuples

CUT_OFF = time(16)


def at(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, minute)


def test_publishes_day_once_after_close_and_merges_late_rows(spark, lake, power_cut):
    staging_dir = Path(lake.location("inbox"))
    table = lake.table(MINUTE_BARS)
    staging_dir.mkdir(parents=True)
    stream_df = read_staging(spark, str(staging_dir), "minute_feed")

    def stage_rows(*rows: tuple) -> None:
        """Write (seq, symbol, time, ingested_at) rows to the staging directory."""
        write_parquet(
            staging_dir / "_draft",
            "minute_feed",
            [make_bar(*row[:3], ingested_at=row[3]) for row in rows],
        )
        (staging_dir / "_draft").rename(staging_dir / f"{rows[0][0]}.parquet")

    query = publish_after_close(stream_df, lake, "100 milliseconds", CUT_OFF)
    try:
        stage_rows((5, "1.SH", at(2, 10), at(2, 10)), (6, "2.SZ", at(2, 10), at(2, 10)))
        query.processAllAvailable()
        stage_rows(
            (7, "1.SH", at(2, 10), at(2, 15, 59)), (8, "1.SH", at(2, 11), at(2, 15, 59))
        )
        query.processAllAvailable()
        assert not table.exists() and get_last_closed_day(lake) == date(2024, 1, 1)
        stage_rows((9, None, None, at(2, 16)))
        query.processAllAvailable()
        assert query.isActive and collect_tuples(table.read(), "seq") == [
            (6,),
            (7,),
            (8,),
        ]
    finally:
        query.stop()

    published_files = list_data_files(table.location)
    late_rows = (
        (1, "2.SZ", at(2, 10), at(3, 9)),
        (10, "1.SH", at(2, 11), at(3, 9)),
        (11, "1.SH", at(2, 14), at(3, 9)),
    )
    stage_rows(*late_rows, (12, "1.SH", at(3, 10), at(3, 10)))
    with power_cut(Journal, "_append"):
        publish_after_close(stream_df, lake, cut_off=CUT_OFF).awaitTermination()
    merged_files = list_data_files(table.location)
    assert find_rewritten_folders(published_files, merged_files) == {
        "trade_date=2024-01-02/exchange=SH"
    }
    command = [
        "publish-days",
        "--lake-root",
        lake.root,
        "--staging-dir",
        str(staging_dir),
        "--cut-off",
        "16:00",
    ]
    cli.main(command)
    assert list_data_files(table.location) == merged_files
    assert collect_tuples(
        build_closing_report(spark.read.parquet(str(staging_dir)), lake, CUT_OFF)
    ) == [
        (date(2024, 1, 2), "SH", True, 1, 1, 1, 3, 300.0, 2),
        (date(2024, 1, 2), "SZ", True, 0, 0, 1, 1, 100.0, 1),
        (date(2024, 1, 3), "SH", False, 1, 0, 0, 0, None, 0),
    ]

    stage_rows((13, "1.SH", at(8, 10), at(8, 10)))
    cli.main(command)
    assert collect_tuples(table.read(), "seq") == [(6,), (7,), (10,), (11,), (12,)]
    assert collect_tuples(lake.table(UNPUBLISHED_MINUTES).read(), "seq") == [(9,)]


def test_resampled_bars_catch_up_with_stream_after_failed_refresh(
    spark, lake, power_cut
):
    staging_dir = Path(lake.location("inbox"))
    resampled_table = lake.table(resampled_minute_bars(5))
    staging_dir.mkdir(parents=True)
    command = [
        "publish-days",
        "--lake-root",
        lake.root,
        "--staging-dir",
        str(staging_dir),
        "--widths",
        "5",
    ]
    rows = [
        make_bar(day, "1.SH", at(day, 10, 1), 1.0, ingested_at=at(day, 10, 1))
        for day in (2, 3, 4)
    ]
    write_parquet(staging_dir / "first.parquet", "minute_feed", rows)
    with power_cut(Table, "overwrite"):
        cli.main(command)
    cli.main(command)
    assert collect_tuples(resampled_table.read(), "time", "close") == [
        (at(2, 10, 5), 1.0),
        (at(3, 10, 5), 1.0),
    ]

    files_before = list_data_files(resampled_table.location)
    write_parquet(
        staging_dir / "late.parquet",
        "minute_feed",
        [make_bar(9, "1.SH", at(2, 10, 2), 2.0, ingested_at=at(4, 11))],
    )
    cli.main(command)
    assert collect_tuples(
        resampled_table.read(), "day(time)", "close", "bar_count"
    ) == [(2, 2.0, 2), (3, 1.0, 1)]
    assert find_rewritten_folders(
        files_before, list_data_files(resampled_table.location)
    ) == {"trade_date=2024-01-02/exchange=SH"}
