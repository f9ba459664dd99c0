"""Read staging folders as streams and process each micro-batch with ``foreachBatch``."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barhouse.lake.layouts import Layout
from barhouse.lake.table import Lake
from barhouse.sources.tables import SCHEMAS

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = threading.Lock()


def read_staging(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the given staging table's schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.load(folder, "parquet", SCHEMAS[table], **options)


def start_stream(
    stream: DataFrame,
    lake: Lake,
    job: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch of new or updated rows and its batch number.

    The job resumes from its checkpoint in the lake. By default it processes all available data and stops. If
    ``every`` specifies a trigger interval such as ``"1 minute"``, it keeps running.
    """
    writer = stream.writeStream.foreachBatch(process_batch).outputMode("update")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=lake.location(f"meta/checkpoints/{job}"))


def publish_aggregate(
    aggregate: DataFrame, lake: Lake, layout: Layout, every: str | None = None
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation by upserting the rows that each batch updates.

    Every batch commits all state store partitions, and adaptive query execution can't coalesce them. The state
    therefore uses one partition per core, a count that is fixed in the checkpoint when the job first starts.
    """
    spark = aggregate.sparkSession
    table = lake.table(layout)
    with _SETTINGS_LOCK:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
        try:
            return start_stream(
                aggregate, lake, layout.name, lambda batch, _: table.merge(batch), every
            )
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)
