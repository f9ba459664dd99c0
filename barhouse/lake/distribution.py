"""Repartition rows before a write to avoid small files and task skew."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.lake.layouts import Layout
from barhouse.operators.lookup import join_lookup
from barhouse.operators.ordering import with_rank

# Partitions with at least this many rows get a dedicated task.
LARGE_PARTITION_ROWS = 50_000

# Tasks sort in memory, using about 400 bytes per bar during a merge. Larger partitions are split across tasks.
ROWS_PER_TASK = 500_000

# Holds a row's task ID when partitions are assigned to tasks by size. Dropped on write.
TASK_COLUMN = "_task"


@dataclass(frozen=True)
class Written:
    """Row and partition counts for a load's incoming data."""

    rows: int = 0
    partitions: int = 0

    def __add__(self, other: "Written") -> "Written":
        return Written(self.rows + other.rows, self.partitions + other.partitions)


@dataclass(frozen=True)
class WriteSize:
    """Size statistics for a write. The totals exceed ``new`` when existing rows are rewritten with the new ones.

    ``large`` holds the hashes of the partitions that get a dedicated task, as computed by ``large_partitions_sql``.
    """

    rows: int
    partitions: int
    largest_partition: int
    new: Written
    large: Sequence[int] = ()


def count_partition_rows(df: DataFrame, layout: Layout) -> DataFrame:
    """Return the row ``count`` of each partition."""
    return df.groupBy(*layout.partition_by).count()


def large_partitions_sql(
    partition_by: Sequence[str], size_col: str, min_rows: int = LARGE_PARTITION_ROWS
) -> str:
    """Build a SQL aggregate that collects the hashes of partitions with ``size_col`` >= ``min_rows``, largest first.

    The result stays small, as each hash corresponds to one write task.
    """
    entry_sql = f"IF({size_col} >= {min_rows}, struct({size_col}, xxhash64({', '.join(partition_by)}) AS hash), NULL)"
    return f"sort_array(collect_list({entry_sql}), false).hash"


def measure(new_counts: DataFrame, stored_counts: DataFrame | None = None) -> WriteSize:
    """Compute the write size from ``count_partition_rows`` of the new rows and any stored rows rewritten with them."""
    sizes_df = new_counts.selectExpr("*", "count AS new")
    if stored_counts is not None:
        grouped = sizes_df.union(stored_counts.selectExpr("*", "0")).groupBy(
            new_counts.columns[:-1]
        )
        sizes_df = grouped.agg(F.expr("sum(count) AS count"), F.expr("sum(new) AS new"))
    aggregates = "sum(count)", "count(*)", "max(count)", "sum(new)", "count_if(new > 0)"
    *totals, large_hashes = sizes_df.selectExpr(
        *aggregates, large_partitions_sql(new_counts.columns[:-1], "count")
    ).first()
    total_rows, num_partitions, max_partition_rows, new_rows, new_partitions = (
        value or 0 for value in totals
    )
    return WriteSize(
        total_rows,
        num_partitions,
        max_partition_rows,
        Written(new_rows, new_partitions),
        large_hashes,
    )


def repartition_for_write(
    df: DataFrame, layout: Layout, size: WriteSize, part_size: int | None = None
) -> DataFrame:
    """Repartition in one shuffle: by table partition if each fits in a task, otherwise by key range.

    Ranges are capped at roughly ``ROWS_PER_TASK`` rows, so task memory does not grow with partition size. If
    ``part_size`` is set, each range has exactly that many rows instead, except for the last in each partition.
    """
    max_rows = part_size or min(layout.rows_per_file, ROWS_PER_TASK)
    min_files = math.ceil(size.rows / max_rows)
    if size.largest_partition <= max_rows:
        return colocate_partitions(df, layout, size.partitions, min_files, size.large)
    if part_size is None:
        return df.repartitionByRange(min_files, *layout.sort_order)
    parts_df = join_lookup(
        df, _compute_part_boundaries(df, layout, part_size), layout.partition_by, "left"
    )
    # Binary search for each row's part index: the number of boundaries at or before its key.
    parts_df = parts_df.withColumn("_part", F.lit(0))
    key_sql = f"struct({', '.join(layout.key)})"
    for power in reversed(
        range(((size.largest_partition - 1) // part_size).bit_length())
    ):
        step_sql = (
            f"IF(get(_starts, _part + {2**power - 1}) <= {key_sql}, {2**power}, 0)"
        )
        parts_df = parts_df.withColumn("_part", F.expr(f"_part + {step_sql}"))
    num_tasks = _compute_task_count(df, size.partitions + min_files, min_files)
    return (
        parts_df.drop("_starts")
        .repartition(num_tasks, *layout.partition_by, "_part")
        .select(df.columns)
    )


def _compute_part_boundaries(
    df: DataFrame, layout: Layout, part_size: int
) -> DataFrame:
    """Return, for each partition, the sorted start keys of every part after the first.

    Per-symbol row counts identify the symbols that contain a boundary, so only their keys need to be ranked.
    """
    partition_sql = ", ".join(layout.partition_by)
    group_cols = [*layout.partition_by, layout.key[0]]
    offset_sql = f"sum(count) OVER (PARTITION BY {partition_sql} ORDER BY {layout.key[0]}) - count AS _before"
    offsets_df = df.groupBy(group_cols).count().selectExpr("*", offset_sql)
    splits_df = offsets_df.filter(
        f"(_before + count - 1) DIV {part_size} * {part_size} >= greatest(_before, 1)"
    )
    ranked_df = with_rank(
        join_lookup(df.select(*layout.sort_order), splits_df, group_cols),
        group_cols,
        layout.key[1:],
    )
    boundaries_df = ranked_df.filter(
        f"_before + rank > 1 AND (_before + rank - 1) % {part_size} = 0"
    )
    start_keys = F.sort_array(F.collect_list(F.struct(*layout.key)))
    return boundaries_df.groupBy(*layout.partition_by).agg(start_keys.alias("_starts"))


def colocate_partitions(
    df: DataFrame,
    layout: Layout,
    num_partitions: int,
    min_files: int,
    large_hashes: Sequence[int] = (),
) -> DataFrame:
    """Shuffle each table partition to a single task so it is written as one file.

    Hash partitioning alone could leave one task sorting several large partitions while others idle. To avoid that skew,
    each partition in ``large_hashes`` gets a dedicated task, largest first, and the rest are hashed to shared tasks.
    """
    shared_tasks = max(
        _compute_task_count(df, num_partitions - len(large_hashes), min_files), 1
    )
    if not large_hashes:
        return df.repartition(shared_tasks, *layout.partition_by)
    task_lookup_df = df.sparkSession.sql(
        f"SELECT posexplode(from_json('{list(large_hashes)}', 'array<bigint>')) AS (_own, _partition)"
    )
    hashed_df = df.withColumn("_partition", F.xxhash64(*layout.partition_by))
    joined_df = hashed_df.join(F.broadcast(task_lookup_df), "_partition", "left")
    task_id = F.expr(
        f"coalesce(_own, {len(large_hashes)} + int(pmod(_partition, {shared_tasks}))) AS {TASK_COLUMN}"
    )
    return joined_df.select(*df.columns, task_id).repartitionById(
        len(large_hashes) + shared_tasks, TASK_COLUMN
    )


def get_task_local_key(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Add the task column, if present, so a window over ``key`` avoids a shuffle. ``key`` must include the partition."""
    return [*key, TASK_COLUMN] if TASK_COLUMN in df.columns else list(key)


def _compute_task_count(df: DataFrame, num_files: int, min_files: int) -> int:
    # Extra tasks make it unlikely that two large files hash to the same task.
    return max(
        min(num_files, 2 * df.sparkSession.sparkContext.defaultParallelism),
        4 * (min_files - 1),
    )
