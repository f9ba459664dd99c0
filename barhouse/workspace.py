"""Helpers for persisting intermediate results so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SETTINGS_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="barhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_run_folder(spark: SparkSession) -> str:
    """Return the shared subfolder for this application's tables, which can be expired once the application ends."""
    return f"{get_shared_folder(spark)}/barhouse-{spark.sparkContext.applicationId}"


def new_temp_location(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the run folder (see ``get_run_folder``)."""
    return f"{get_run_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, *metrics: str | Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes named aggregate metrics during the next job over ``rows``.

    No shuffle should follow in that job: Spark counts retried tasks exactly once only in a job's final stage.
    """
    observation = Observation()
    aggregates = (
        F.expr(metric) if isinstance(metric, str) else metric for metric in metrics
    )
    return rows.observe(observation, *aggregates), observation


def checkpoint_with_metrics(
    rows: DataFrame, *metrics: str | Column, only: str = "true"
) -> tuple[DataFrame, dict]:
    """Checkpoint the rows matching the ``only`` predicate and compute named metrics over all rows in one pass."""
    rows, observation = observe_metrics(rows, *metrics)
    return checkpointed(rows.filter(only)), observation.get


def stored(
    rows: DataFrame, label: str, rows_per_file: int = 0, batch_rows: int | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder and read them back.

    Unlike a checkpoint, the table gets new input splits on read and supports column pruning and predicate pushdown.
    ``batch_rows`` caps the rows per row group, and so per read batch. Upstream shuffle files are released immediately
    instead of at a later garbage collection.
    """
    spark = rows.sparkSession
    path = new_temp_location(spark, label)
    options = {"parquet.block.size": 16 << 20, "maxRecordsPerFile": rows_per_file}
    if batch_rows:
        options["parquet.block.row.count.limit"] = batch_rows
    with _override_setting(spark, _RELEASE_SHUFFLES, "true"):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits file listing to two tasks per core.

    By default Spark launches one task per folder, which takes far longer than listing a small folder.
    """
    return _override_setting(
        spark, _LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism)
    )


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. With concurrent threads, only the one that changed it restores it."""
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            with _SETTINGS_LOCK:
                spark.conf.set(name, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors and unpersist on exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
