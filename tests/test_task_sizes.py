"""Tests for how file listing, imports, merges and compaction distribute work across Spark tasks."""

import uuid
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import MEASURES
from barhouse.functions.text import unique_source_id
from barhouse.jobs import minute_import
from barhouse.jobs.feed_merge import publish_feed, upsert_feed
from barhouse.lake.archive_store import ArchiveStore
from barhouse.lake.compaction import append_loads, compact
from barhouse.lake.journal import Journal
from barhouse.lake.layouts import MINUTE_BARS
from barhouse.streaming.close_of_day import publish_after_close
from barhouse.streaming.publishing import publish_minute_archives, publish_minutes
from barhouse.streaming.runner import read_staging
from tests.support.build import (
    archive,
    make_bar,
    list_data_files,
    make_df,
    write_parquet,
)
from tests.support.compare import collect_tuples

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
BUSY_DAYS, BARS_PER_DAY = 4, 50_000


def count_spark_tasks(spark, action: Callable) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids)


def test_archive_partition_discovery_limits_task_count(spark, lake):
    store = ArchiveStore(lake)
    num_cores = spark.sparkContext.defaultParallelism
    original_parallelism = spark.conf.get(LISTING_PARALLELISM_KEY)
    partition_dir = Path(store.table.location, "trade_date=2024-01-02", "exchange=SH")
    num_archives = 40 + 2 * num_cores
    for i in range(num_archives):
        write_parquet(
            partition_dir / f"source={i}" / "part-0.parquet",
            "symbol string",
            [("1.SH",)],
        )
    assert 0 < count_spark_tasks(spark, store.read) <= 2 * num_cores
    assert (
        store.read().count() == num_archives
        and spark.conf.get(LISTING_PARALLELISM_KEY) == original_parallelism
    )


@pytest.fixture
def busy_feed(spark) -> DataFrame:
    """Return a minute feed of several high-volume days and a final one-bar day, each ingested after market close."""
    day_offset_expr = f"make_dt_interval(int(id DIV {BARS_PER_DAY}))"
    keys_df = spark.range(BUSY_DAYS * BARS_PER_DAY + 1).selectExpr(
        "id AS seq",
        f"(id % {BARS_PER_DAY}) DIV 100 || '.SH' AS symbol",
        f"TIMESTAMP_NTZ '2024-01-01 09:31:00' + {day_offset_expr} + make_dt_interval(0, 0, int(id % 100)) AS time",
        f"TIMESTAMP_NTZ '2024-01-01 16:00:00' + {day_offset_expr} AS ingested_at",
    )
    template_df = make_df(spark, "minute_feed", [make_bar(0, None, None)])
    return keys_df.crossJoin(template_df.drop(*keys_df.columns)).select(
        template_df.columns
    )


def assert_one_task_per_day(lake) -> None:
    table = lake.table(MINUTE_BARS)
    task_ids = [
        Path(name).name.split("-")[1] for name in list_data_files(table.location)
    ]
    assert len(task_ids) == len(set(task_ids)) == BUSY_DAYS + 1
    assert (
        collect_tuples(table.read().groupBy("trade_date").count(), "count")
        == [(1,)] + [(BARS_PER_DAY,)] * BUSY_DAYS
    )


@pytest.mark.parametrize(
    "load",
    [
        pytest.param(
            lambda feed_df, lake: publish_feed(feed_df, lake, MINUTE_BARS), id="logged"
        ),
        pytest.param(
            lambda feed_df, lake: upsert_feed(feed_df, lake.table(MINUTE_BARS)),
            id="unlogged",
        ),
        pytest.param(
            lambda feed_df, lake: Journal(lake, MINUTE_BARS).merge("test", feed_df),
            id="uncompared",
        ),
    ],
)
def test_merge_uses_one_task_per_large_partition(lake, busy_feed, load):
    load(busy_feed, lake)
    assert_one_task_per_day(lake)


@pytest.fixture
def sources_derived(spark, monkeypatch):
    """Return an accumulator counting the rows for which the minute import derives a source ID from a path."""
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda source_id: call_count.add(1) or source_id
    ).asNondeterministic()
    monkeypatch.setattr(
        minute_import,
        "unique_source_id",
        lambda path: counting_udf(unique_source_id(path)),
    )
    return call_count


def make_synthetic_archives(
    spark, num_archives: int, bars_per_archive: int
) -> DataFrame:
    records = [f"{i}.SH,2024-01-02 09:31:00,1" for i in range(bars_per_archive)]
    return make_df(
        spark,
        "minute_archives",
        [archive(i, f"{i}.zip", *records) for i in range(num_archives)],
    )


def test_source_id_is_derived_once_per_archive(spark, sources_derived):
    archives_df = make_synthetic_archives(spark, 2, 30)
    actual = collect_tuples(
        minute_import.read_minute_records(archives_df), "path", "source"
    )
    assert actual == sorted(
        collect_tuples(
            archives_df.select("path", unique_source_id("path").alias("source"))
        )
        * 30
    )
    assert sources_derived.value == 2


def test_days_closed_in_same_batch_are_sorted_in_separate_tasks(spark, lake, busy_feed):
    busy_feed.write.parquet(staging_path := lake.location("staging/minute_feed"))
    publish_after_close(
        read_staging(spark, staging_path, "minute_feed"), lake
    ).awaitTermination()
    assert_one_task_per_day(lake)


def test_small_correction_batch_is_distributed_by_existing_partition_size(
    spark, lake, busy_feed
):
    upsert_feed(busy_feed, lake.table(MINUTE_BARS))
    corrections_df = busy_feed.filter(f"seq % {BARS_PER_DAY} = 0").withColumn(
        "close", busy_feed.close + 1
    )
    corrections_df.write.parquet(staging_path := lake.location("staging/minute_feed"))
    publish_minutes(
        read_staging(spark, staging_path, "minute_feed"), lake
    ).awaitTermination()
    assert (
        lake.table(MINUTE_BARS).read().filter("close > open").count() == BUSY_DAYS + 1
    )
    assert_one_task_per_day(lake)


def test_streaming_import_derives_source_id_once_per_archive(
    spark, lake, sources_derived
):
    make_synthetic_archives(spark, 2, 30).write.parquet(
        staging_path := lake.location("staging/minute_archives")
    )
    publish_minute_archives(
        read_staging(spark, staging_path, "minute_archives"), lake
    ).awaitTermination()
    assert collect_tuples(
        ArchiveStore(lake).read().groupBy("source").count(), "count"
    ) == [(30,), (30,)]
    assert sources_derived.value == 2


def test_reading_imported_data_uses_fewer_tasks_than_archives(spark, lake):
    num_archives = 40 + 2 * spark.sparkContext.defaultParallelism
    assert (
        minute_import.import_minute_files(
            make_synthetic_archives(spark, num_archives, 2), lake
        ).files_written
        == num_archives
    )
    assert count_spark_tasks(spark, ArchiveStore(lake).read) < num_archives
    assert (
        collect_tuples(
            ArchiveStore(lake).read().groupBy("path", "source").count(), "count"
        )
        == [(2,)] * num_archives
    )


def test_compaction_uses_one_task_per_large_partition(lake, busy_feed):
    high_cardinality_df = busy_feed.withColumns(
        {name: F.sin(F.col("seq") + offset) for offset, name in enumerate(MEASURES)}
    )
    append_loads(
        lake.table(MINUTE_BARS),
        high_cardinality_df.filter(f"seq < {BUSY_DAYS * BARS_PER_DAY}"),
        ["seq % 2"],
    )
    assert (
        collect_tuples(compact(lake.table(MINUTE_BARS)), "files_before", "files_after")
        == [(2, 1)] * BUSY_DAYS
    )
    assert (
        len({Path(name).name.split("-")[1] for name in list_data_files(lake.root)})
        == BUSY_DAYS
    )
    assert lake.table(MINUTE_BARS).read().count() == BUSY_DAYS * BARS_PER_DAY
