"""Read and write tables with many small partitions, such as one per archive, day and exchange.

On a mounted file system, per-file overhead dominates Spark's small-file writes: it may spawn a process for each file
and directory, and the driver then commits the partitions one at a time. A new small partition has no files to replace,
so the task that sorted it writes it with PyArrow and renames the file into place.

Spark's reader has similar per-file overhead, and the driver first processes every file name. For full scans of such
tables, tasks list the files instead, Spark distributes the paths, and PyArrow reads them.
"""

import glob
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barhouse import storage
from barhouse.lake.distribution import (
    LARGE_PARTITION_ROWS,
    WriteSize,
    repartition_for_write,
    measure,
)
from barhouse.lake.table import ROW_GROUP_ROWS, Table
from barhouse.operators.sizing import exclude_keys, semi_join
from barhouse.workspace import checkpoint_with_metrics

_FOLDER_COLUMN = "_folder"
_ROWS_PER_TASK = 5 * LARGE_PARTITION_ROWS
# Below this row count, dictionary encoding takes a quarter of a file's write time and saves little space.
_DICTIONARY_ROWS = 1_000

# Above this average file size, Spark's column pruning and row group skipping outweigh the cost of opening files.
SMALL_FILE_BYTES = 256 << 10
_FILES_PER_TASK = 2_000
_BATCH_ROWS = 20_000


def _get_local_path(table: Table) -> Path | None:
    parsed_uri = urlsplit(storage.uri(table.spark, table.location))
    return Path(unquote(parsed_uri.path)) if parsed_uri.scheme == "file" else None


def overwrite_many(
    table: Table, df: DataFrame, counts_df: DataFrame, size: WriteSize, part_size: int
) -> None:
    """Overwrite partitions of a Parquet table like ``Table.overwrite``, writing small ones with PyArrow.

    ``df`` must already be conformed; ``counts_df`` and ``size`` come from ``count_partition_rows`` and ``measure``.
    Each partition becomes visible atomically. Falls back to Spark's writer for partitions that are large, already
    contain files or have a name that needs escaping, and for all partitions on HDFS or an object store.
    """
    layout = table.layout
    if root := _get_local_path(table):
        folder_col = F.ifnull(layout.partition_folder(), F.lit(""))
        max_rows = min(part_size, LARGE_PARTITION_ROWS)
        df, counts_df = df.withColumn(_FOLDER_COLUMN, folder_col), counts_df.withColumn(
            _FOLDER_COLUMN, folder_col
        )
        large_folders_df = counts_df.where(f"count > {max_rows}").select(_FOLDER_COLUMN)
        has_large = size.largest_partition > max_rows
        small_df = (
            exclude_keys(df, large_folders_df, [_FOLDER_COLUMN]) if has_large else df
        )
        num_tasks = max(
            2 * table.spark.sparkContext.defaultParallelism, size.rows // _ROWS_PER_TASK
        )
        repartitioned_df = small_df.drop(_FOLDER_COLUMN).repartition(
            min(num_tasks, size.partitions), *layout.partition_by
        )
        sorted_df = (
            repartitioned_df.sortWithinPartitions(*layout.sort_order)
            .withColumn(_FOLDER_COLUMN, folder_col)
            .drop(*layout.partition_by)
        )
        write_partitions = partial(
            fill_empty_folders,
            root=root,
            plain_folder="/".join(
                f"{name}=[A-Za-z0-9_.-]+" for name in layout.partition_by
            ),
            file_name=f"part-00000-{uuid.uuid4()}.c000.snappy.parquet",
        )
        skipped_df, metrics = checkpoint_with_metrics(
            sorted_df.mapInArrow(write_partitions, f"{_FOLDER_COLUMN} string"),
            "count(*) AS n",
        )
        table.spark.catalog.refreshByPath(table.location)
        if not (has_large or metrics["n"]):
            return
        df, counts_df = (
            semi_join(
                full_df, skipped_df.union(large_folders_df), [_FOLDER_COLUMN]
            ).drop(_FOLDER_COLUMN)
            for full_df in (df, counts_df)
        )
        size = measure(counts_df)
    table.write(
        repartition_for_write(df, layout, size, part_size), "overwrite", part_size
    )


def fill_empty_folders(
    batches: Iterable[pa.RecordBatch], root: Path, plain_folder: str, file_name: str
) -> Iterator[pa.RecordBatch]:
    """Write one file per group of consecutive rows with the same ``_folder``, and yield the skipped folders.

    A folder is skipped if it contains other files or does not match the ``plain_folder`` regex. The file name is
    the same across attempts, so a retried task overwrites only its own files.
    """
    for name, slices in groupby(_split_batches_by_folder(batches), itemgetter(0)):
        folder = root / name
        if not re.fullmatch(plain_folder, name) or _has_other_files(folder, file_name):
            yield pa.record_batch({_FOLDER_COLUMN: [name]})
            continue
        arrow_table = pa.Table.from_batches([batch for _, batch in slices])
        buffer = pa.BufferOutputStream()
        options = {
            "compression": "snappy",
            "use_dictionary": len(arrow_table) >= _DICTIONARY_ROWS,
            "store_schema": False,
        }
        pq.write_table(
            arrow_table, buffer, ROW_GROUP_ROWS, write_page_checksum=True, **options
        )
        root.mkdir(parents=True, exist_ok=True)
        (temp_path := root / f".{uuid.uuid4()}.next").write_bytes(buffer.getvalue())
        folder.mkdir(parents=True, exist_ok=True)
        temp_path.replace(folder / file_name)


def _has_other_files(folder: Path, file_name: str) -> bool:
    return folder.exists() and any(file.name != file_name for file in folder.iterdir())


def _split_batches_by_folder(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        folder_runs = pc.run_end_encode(batch[_FOLDER_COLUMN])
        data_batch = batch.select(
            [name for name in batch.schema.names if name != _FOLDER_COLUMN]
        )
        for name, (start, end) in zip(
            folder_runs.values.to_pylist(),
            pairwise([0, *folder_runs.run_ends.to_pylist()]),
        ):
            yield name, data_batch.slice(start, end - start)


def read_many(table: Table, small_file_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Read an entire Parquet table like ``Table.read``, listing files eagerly without collecting them to the driver.

    Falls back to Spark's reader if the average file exceeds ``small_file_bytes``, and on HDFS or an object store.
    """
    spark = table.spark
    layout = table.layout
    root = _get_local_path(table)
    top_glob, *nested_globs = (f"{name}=*" for name in layout.partition_by)
    if not root or not (folders := glob.glob(top_glob, root_dir=root)):
        return table.read()
    table.check_layout()
    patterns_df = spark.createDataFrame(
        pa.table(
            {"pattern": ["/".join([glob.escape(f), *nested_globs]) for f in folders]}
        )
    )
    listing_df = patterns_df.mapInArrow(
        partial(_list_files, root=root), "file string, bytes bigint"
    )
    files_df, metrics = checkpoint_with_metrics(
        listing_df, "count(*) AS files", "avg(bytes) AS bytes"
    )
    if not metrics["files"] or metrics["bytes"] > small_file_bytes:
        return table.read()
    num_tasks = max(
        2 * spark.sparkContext.defaultParallelism, metrics["files"] // _FILES_PER_TASK
    )
    partition_cols = (
        _extract_partition_value("file", name).cast(layout.columns[name]).alias(name)
        for name in layout.partition_by
    )
    repartitioned_df = files_df.repartition(
        min(num_tasks, metrics["files"]), "file"
    ).select("file", *partition_cols)
    schema = layout.typed(spark.range(0)).schema.toNullable()
    return repartitioned_df.mapInArrow(
        partial(_read_files, root=root, schema=to_arrow_schema(schema)), schema
    )


def _extract_partition_value(path_col: str, partition_col: str) -> Column:
    """Extract a partition value from a file path as a string, decoding Spark's path escaping."""
    escaped = f"nullif(regexp_extract({path_col}, '(?:^|/){partition_col}=([^/]*)'), '__HIVE_DEFAULT_PARTITION__')"
    return F.expr(f"url_decode(replace({escaped}, '+', '%2B'))")


def _list_files(
    batches: Iterable[pa.RecordBatch], root: Path
) -> Iterator[pa.RecordBatch]:
    """List data files in directories matching each ``pattern``, skipping hidden, empty and partially copied files."""
    patterns = (
        pattern for batch in batches for pattern in batch["pattern"].to_pylist()
    )
    paths = (
        path
        for pattern in patterns
        for path in glob.iglob(f"{pattern}/[!._]*", root_dir=root)
    )
    file_stats = (
        {"file": path, "bytes": os.path.getsize(f"{root}/{path}")} for path in paths
    )
    files = (
        file
        for file in file_stats
        if file["bytes"] and not file["file"].endswith("._COPYING_")
    )
    while chunk := list(islice(files, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk)


def _read_files(
    batches: Iterable[pa.RecordBatch], root: Path, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read each ``file`` and add its partition values, combining rows from multiple files into each batch."""
    for file_batch in batches:
        data_schema = pa.schema(
            field for field in schema if field.name not in file_batch.schema.names
        )
        chunks, buffered_rows = [], 0
        for file_index, path in enumerate(file_batch["file"].to_pylist()):
            with pa.OSFile(f"{root}/{path}") as source:
                parquet_file = pq.ParquetFile(source, page_checksum_verification=True)
                for group_index in range(parquet_file.num_row_groups):
                    row_group = _conform_to_schema(
                        parquet_file.read_row_group(group_index, use_threads=False),
                        data_schema,
                    )
                    chunks.append((file_index, row_group))
                    if (buffered_rows := buffered_rows + len(row_group)) >= _BATCH_ROWS:
                        yield from _with_partition_columns(chunks, file_batch, schema)
                        chunks, buffered_rows = [], 0
        if buffered_rows:
            yield from _with_partition_columns(chunks, file_batch, schema)


def _conform_to_schema(arrow_table: pa.Table, schema: pa.Schema) -> pa.Table:
    """Cast ``arrow_table`` to ``schema``, filling missing columns with nulls and dropping extra columns."""
    if arrow_table.schema == schema:
        return arrow_table
    columns_by_name = {
        name.lower(): column
        for name, column in zip(arrow_table.column_names, arrow_table.columns)
    }
    return pa.table(
        {
            name: columns_by_name.get(name, pa.nulls(len(arrow_table)))
            for name in schema.names
        }
    ).cast(schema)


def _with_partition_columns(
    chunks: list[tuple[int, pa.Table]], file_batch: pa.RecordBatch, schema: pa.Schema
) -> list[pa.RecordBatch]:
    file_indices, tables = zip(*chunks)
    data = pa.concat_tables(tables)
    partition_values = file_batch.take(np.repeat(file_indices, list(map(len, tables))))
    columns = {
        name: (data if name in data.column_names else partition_values)[name]
        for name in schema.names
    }
    return pa.table(columns).combine_chunks().to_batches()
