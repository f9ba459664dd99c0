"""List a directory tree on the executors, breadth first.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, but an import must include them. Walking
the tree from the driver would cost one call per file, so each level is listed in parallel on the executors instead.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial, reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from barhouse import storage
from barhouse.task_files import is_supported_uri, locate
from barhouse.workspace import checkpointed, checkpoint_with_metrics

_FILES_SCHEMA = "path string, size_bytes bigint, mtime_ms bigint, uri string"
_ENTRIES_PER_BATCH = 50_000
_TASKS_PER_CORE = 4


def walk_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """List all files, including hidden and empty ones, as relative ``path``, ``size_bytes``, ``mtime_ms``, ``uri``."""
    root = storage.uri(spark, folder).rstrip("/")
    if not is_supported_uri(root):
        return _walk_with_hadoop(spark, folder, recursive)
    list_entries = partial(
        _list_entries, root=root, s3_settings=storage.s3_settings(spark)
    )
    folders = spark.sql("SELECT '' AS path")
    files_by_level = []
    while True:
        entries = folders.mapInArrow(list_entries, f"{_FILES_SCHEMA}, is_file boolean")
        entries, metrics = checkpoint_with_metrics(
            entries, "count_if(NOT is_file) AS folders"
        )
        files_by_level.append(entries.filter("is_file").drop("is_file"))
        if not (recursive and metrics["folders"]):
            return reduce(DataFrame.union, files_by_level)
        num_partitions = min(
            metrics["folders"], _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        folders = (
            entries.filter("NOT is_file")
            .selectExpr("path || '/' AS path")
            .repartition(num_partitions)
        )


def _list_entries(
    batches: Iterable[pa.RecordBatch], root: str, s3_settings: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Yield the files and folders directly under each ``path``, which must be empty or end with a slash."""
    file_system, root_path = locate(root, s3_settings)
    for prefix in (prefix for batch in batches for prefix in batch["path"].to_pylist()):
        file_infos = file_system.get_file_info(
            fs.FileSelector(f"{root_path}/{prefix}".rstrip("/"))
        )
        entries = (
            entry
            for entry in file_infos
            if entry.type in (fs.FileType.File, fs.FileType.Directory)
        )
        while entry_batch := list(islice(entries, _ENTRIES_PER_BATCH)):
            paths = [prefix + entry.base_name for entry in entry_batch]
            yield pa.record_batch(
                {
                    "path": paths,
                    "size_bytes": [entry.size or 0 for entry in entry_batch],
                    "mtime_ms": [
                        (entry.mtime_ns or 0) // 1_000_000 for entry in entry_batch
                    ],
                    "uri": [f"{root}/{quote(path)}" for path in paths],
                    "is_file": [entry.is_file for entry in entry_batch],
                }
            )


def _walk_with_hadoop(spark: SparkSession, folder: str, recursive: bool) -> DataFrame:
    """List files on the driver in bounded batches, as a fallback for file systems that only Hadoop supports."""
    files = storage.iter_files(spark, folder, recursive)
    batches = [spark.createDataFrame([], _FILES_SCHEMA)]
    while file_batch := list(islice(files, _ENTRIES_PER_BATCH)):
        batches.append(checkpointed(spark.createDataFrame(file_batch, _FILES_SCHEMA)))
    return reduce(DataFrame.union, batches)
