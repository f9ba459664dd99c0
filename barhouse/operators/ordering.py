"""Row numbering and lag for groups of any size.

A window function processes an entire group in one task. These operators instead sort rows into evenly sized range
partitions, so a large group can span many of them, and exchange only offsets or boundary rows between partitions.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.lookup import join_lookup
from barhouse.workspace import checkpointed


def _sort_into_partitions(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    # Range boundaries come from sampling, so checkpoint to ensure both downstream branches see the same partitions.
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return checkpointed(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _ordinal",
        )
    )


def _collect_partition_stats(df: DataFrame) -> list[tuple[int, int, int]]:
    """Collect (partition ID, last ordinal, row count) in partition order. This is only one entry per task."""
    return sorted(
        map(tuple, df.groupBy("_slice").agg(F.max("_ordinal"), F.count("*")).collect())
    )


def _partition_lookup_sql(values_by_partition: dict[int, int]) -> str:
    """Build a SQL expression that looks up the value for a row's partition, or null if it has none."""
    json_values = ",".join(
        str(values_by_partition.get(partition_id, "null"))
        for partition_id in range(max(values_by_partition, default=0) + 1)
    )
    return f"get(from_json('[{json_values}]', 'array<bigint>'), _slice)"


def with_position_and_count(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Like ``with_position``, but also return the total row count, which needs no extra pass."""
    df = _sort_into_partitions(df, order_by)
    offsets, total_rows = {}, 0
    for partition_id, last_ordinal, row_count in _collect_partition_stats(df):
        total_rows += row_count
        offsets[partition_id] = total_rows - last_ordinal
    return (
        df.selectExpr(
            "* EXCEPT (_slice, _ordinal)",
            f"_ordinal + {_partition_lookup_sql(offsets)} AS position",
        ),
        total_rows,
    )


def with_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a global, 1-based row number as ``position``. ``order_by`` must uniquely identify each row."""
    return with_position_and_count(df, order_by)[0]


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``.

    ``order_by`` must uniquely identify each row within a group, and the group columns must not be null.
    """
    df = _sort_into_partitions(df, [*group_cols, *order_by])
    join_keys = [*group_cols, "_slice"]
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    partition_stats = df.groupBy(*join_keys).agg(
        F.expr("count(*) AS _rows"), F.expr("max(_ordinal) AS _last")
    )
    offsets = partition_stats.selectExpr(
        *join_keys,
        f"sum(_rows) OVER ({group_window} ORDER BY _slice) - _last AS _shift",
        f"sum(_rows) OVER ({group_window}) AS group_size",
    )
    joined = join_lookup(df, offsets, join_keys)
    return joined.selectExpr(
        "* EXCEPT (_slice, _ordinal, _shift)", "_ordinal + _shift AS rank"
    )


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    lag_cols: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with the ``lag_cols`` of the group's preceding row, or null for its first row.

    ``order_by`` must uniquely identify each row within a group.
    """
    df = _sort_into_partitions(df, [*group_cols, *order_by])
    # Replicate each partition's last row into the next partition so that lag works across boundaries.
    partition_stats = _collect_partition_stats(df)
    last_ordinal_sql = _partition_lookup_sql(
        {partition_id: ordinal for partition_id, ordinal, _ in partition_stats[:-1]}
    )
    next_partition_sql = _partition_lookup_sql(
        {stats[0]: next_stats[0] for stats, next_stats in pairwise(partition_stats)}
    )
    replicated = df.selectExpr(
        "*",
        f"explode(IF(_ordinal = {last_ordinal_sql}, array(_slice, {next_partition_sql}), array(_slice))) AS _host",
    )
    window = f"PARTITION BY _host, {', '.join(group_cols)} ORDER BY _ordinal"
    lagged = replicated.selectExpr(
        "*", f"lag(struct({', '.join(lag_cols)})) OVER ({window}) AS previous"
    )
    return lagged.filter("_host = _slice").drop("_slice", "_ordinal", "_host")
