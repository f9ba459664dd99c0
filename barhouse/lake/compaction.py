"""Manage a table's data files: list them, append separate files per load, and compact small files."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.lake.distribution import large_partitions_sql, colocate_partitions
from barhouse.lake.table import Table
from barhouse.operators.lookup import join_lookup
from barhouse.operators.ordering import with_position
from barhouse.operators.sizing import listed_keys
from barhouse.workspace import checkpointed, limit_listing_parallelism

MIN_FILE_BYTES = 256 << 20

# Sorting can shrink a partition so much that it counts as fragmented again, so one pass may not be enough.
_MAX_PASSES = 3

# Partitions whose files total at least this size get a dedicated task.
_LARGE_PARTITION_BYTES = 1 << 20

_BINARY_FILE_SCHEMA = "path string NOT NULL, modificationTime timestamp NOT NULL, length bigint NOT NULL, content binary"

log = logging.getLogger(__name__)


def get_partition_sizes(
    table: Table, partition_hint: DataFrame | None = None
) -> DataFrame:
    """Return a snapshot of each partition's data file count (``files``) and size (``bytes``), without opening files.

    If ``partition_hint`` lists stored partitions, other partitions may be omitted.
    """
    layout = table.layout
    leading_column = table.layout.partition_by[0]
    leading_values = (
        None
        if partition_hint is None
        else listed_keys(partition_hint, [leading_column])
    )
    pattern = table.pattern(
        leading_values and {leading_column: [value for (value,) in leading_values]}
    )
    partition_schema = ", ".join(
        f"{name} {layout.columns[name]}" for name in layout.partition_by
    )
    with limit_listing_parallelism(table.spark):
        files = table.spark.read.load(
            pattern,
            "binaryFile",
            f"{_BINARY_FILE_SCHEMA}, {partition_schema}",
            basePath=table.location,
        )
    sizes = files.groupBy(*layout.partition_by).agg(
        F.expr("count(*) AS files"), F.expr("sum(length) AS bytes")
    )
    return checkpointed(sizes)


def describe_parts(table: Table) -> DataFrame:
    """Describe each file of a bar table: its ``part_no`` within the partition, row count, and first and last key."""
    partition_columns = table.layout.partition_by
    df = table.read().selectExpr("*", "input_file_name() AS file")
    file_stats = df.groupBy(*partition_columns, "file").agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(struct(symbol, time)) AS first"),
        F.expr("max(struct(symbol, time)) AS last"),
    )
    return file_stats.selectExpr(
        *partition_columns,
        f"row_number() OVER (PARTITION BY {', '.join(partition_columns)} ORDER BY first) - 1 AS part_no",
        "row_count",
        "first.symbol AS first_symbol",
        "first.time AS first_time",
        "last.symbol AS last_symbol",
        "last.time AS last_time",
    )


def append_loads(table: Table, df: DataFrame, load: Sequence[str]) -> None:
    """Append multiple loads in one job, writing separate files for each as if they were appended individually.

    ``load`` lists the expressions that identify a load. Each load gets dedicated tasks in proportion to its
    row count.
    """
    df = table.conform(df).selectExpr(
        "*", f"xxhash64({', '.join(load)}) AS _load", "spark_partition_id() AS _input"
    )
    loads = df.groupBy("_load").agg(
        F.expr(f"ceil(count(*) / {table.layout.rows_per_file}) AS _shares")
    )
    splits = with_position(
        loads.selectExpr("*", "explode(sequence(1, _shares)) AS _share"),
        ["_load", "_share"],
    )
    if num_tasks := splits.count():
        with_offsets = join_lookup(df, splits.filter("_share = 1"), ["_load"])
        repartitioned = with_offsets.repartitionById(
            num_tasks, F.expr("int(position - 1 + pmod(_input, _shares))")
        )
        table.write(repartitioned.selectExpr(*table.layout.columns), "append")


def compact(table: Table, smallest_file_bytes: int = MIN_FILE_BYTES) -> DataFrame:
    """Rewrite only the partitions whose average file size is too small.

    New files are sorted and target one to four times ``smallest_file_bytes``. No rows are added,
    dropped or changed. Returns each partition's ``files_before`` and ``files_after``.
    """
    partition_columns = list(table.layout.partition_by)
    table.recover()
    if not table.exists():
        return table.read().selectExpr(
            *partition_columns, "0L AS files_before", "0L AS files_after"
        )
    sizes_before = sizes_after = get_partition_sizes(table)
    for _ in range(_MAX_PASSES):
        if not _rewrite_fragmented(table, sizes_after, smallest_file_bytes):
            break
        sizes_after = get_partition_sizes(table)
    return sizes_before.selectExpr(*partition_columns, "files AS files_before").join(
        sizes_after.selectExpr(*partition_columns, "files AS files_after"),
        partition_columns,
    )


def _rewrite_fragmented(
    table: Table, partition_sizes: DataFrame, smallest_file_bytes: int
) -> bool:
    layout = table.layout
    target_bytes = 2 * smallest_file_bytes
    fragmented = partition_sizes.filter(
        f"files > greatest(1, bytes DIV {smallest_file_bytes})"
    )
    fragmented = fragmented.selectExpr(
        "*", f"bytes <= {2 * target_bytes} AS fits_one_file"
    )
    large_partitions_expr = F.expr(
        large_partitions_sql(layout.partition_by, "bytes", _LARGE_PARTITION_BYTES)
    )
    size_classes = (
        fragmented.groupBy("fits_one_file")
        .agg(F.count("*"), F.sum("bytes"), large_partitions_expr)
        .take(2)
    )
    for fits_one_file, num_partitions, total_bytes, large_partitions in size_classes:
        log.info(
            "compacting %d partitions of %s (%d bytes)",
            num_partitions,
            table.location,
            total_bytes,
        )
        df = table.read_partitions_of(
            fragmented.filter(f"fits_one_file = {fits_one_file}")
        )
        num_files = math.ceil(total_bytes / target_bytes)
        if fits_one_file:
            repartitioned = colocate_partitions(
                df, layout, num_partitions, num_files, large_partitions
            )
        else:
            # Appends may repeat a key many times, so use the input partition ID as the final range key.
            tagged = df.withColumn("_input", F.spark_partition_id())
            repartitioned = tagged.repartitionByRange(
                num_files, *layout.sort_order, "_input"
            ).drop("_input")
        table.write(repartitioned, "overwrite")
    return bool(size_classes)
