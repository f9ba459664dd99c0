"""Detect the per-key changes that a load will make to the affected partitions.

New and stored rows are co-located by the shuffle that the write already requires. A single window per key selects the
winning row after the load and compares it with the previous winner. Rows are compared by 64-bit column hashes.
"""

from collections.abc import Iterable, Mapping, Sequence
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.lake.distribution import get_task_local_key
from barhouse.lake.layouts import LINEAGE_COLUMNS, Layout
from barhouse.operators.latest import top_per_key


class RowRole(IntEnum):
    """The role of a candidate row in a comparison."""

    # A key present in another table with the same name, so the load neither adds nor removes it.
    ELSEWHERE = 0
    # A stored row that is deleted even if no new row has its key.
    WITHDRAWN = 1
    # A stored row that is retained unless a new row supersedes it.
    STORED = 2
    NEW = 3


def with_role(df: DataFrame, role: RowRole) -> DataFrame:
    """Add a ``_role`` column to conformed rows so they can be passed to ``compare``."""
    return df.selectExpr("*", f"{role} AS _role")


def _hash(columns: Iterable[str]) -> Column:
    # xxhash64 skips nulls, so without null flags it would miss a value moving to an adjacent column.
    return F.expr(
        f"xxhash64({', '.join(['0', *(f'{name}, {name} IS NULL' for name in columns)])})"
    )


def _build_hash_columns(layout: Layout) -> dict[str, Column]:
    value_columns = (
        name
        for name in layout.columns
        if name not in (*layout.sort_order, *LINEAGE_COLUMNS)
    )
    return {"_values": _hash(value_columns), "_hash": _hash(layout.columns)}


def compare(
    candidates: DataFrame,
    layout: Layout,
    newest_by: Sequence[str] = (),
    merge_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per key in ``candidates``: the row retained after the load, if there is one.

    The row with the greatest ``newest_by`` wins, and new rows win ties. ``merge_exprs`` maps columns to SQL that takes
    values from other rows with the same key. The SQL may reference ``_new``, and ``{key}`` for the per-key window.

    ``_held`` is true if the row is in the table after the load, and ``_brought`` if the load contained its key.
    ``_change`` is ``added``, ``removed``, ``replaced`` (a value changed), ``restamped`` (only lineage changed) or null.
    """
    order_by = [f"{name} DESC" for name in ("_held", *newest_by, "_role")]
    key = get_task_local_key(candidates, layout.sort_order)
    window = f"""(PARTITION BY {", ".join(key)} ORDER BY {", ".join(order_by)}
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    flags = {
        "_new": F.expr(f"_role = {RowRole.NEW}"),
        "_held": F.expr(f"_role >= {RowRole.STORED}"),
    }
    ranked_hashes = f"struct({', '.join([*newest_by, '_values', '_hash'])})"
    window_exprs = {
        "_before": f"max(IF(_role IN ({RowRole.WITHDRAWN}, {RowRole.STORED}), {ranked_hashes}, NULL)) OVER {{key}}",
        "_brought": "bool_or(_new) OVER {key}",
        "_elsewhere": f"bool_or(_role = {RowRole.ELSEWHERE}) OVER {{key}}",
        **(merge_exprs or {}),
    }
    df = candidates.withColumns(flags | _build_hash_columns(layout))
    df = df.withColumns(
        {
            name: F.expr(template.format(key=window))
            for name, template in window_exprs.items()
        }
    )
    top_rows = top_per_key(df, key, order_by, 1, "_place")
    change_sql = """CASE WHEN _held = (_before IS NULL) THEN IF(_elsewhere, 'replaced', IF(_held, 'added', 'removed'))
                     WHEN _before._values <> _values THEN 'replaced'
                     WHEN _before._hash <> _hash THEN 'restamped' END AS _change"""
    return (
        top_rows.withColumns(_build_hash_columns(layout)) if merge_exprs else top_rows
    ).selectExpr(
        *layout.columns,
        "_held",
        "_brought",
        "_elsewhere",
        "_hash",
        "_before._hash AS _old_hash",
        change_sql,
    )


def mark_all_added(df: DataFrame, layout: Layout) -> DataFrame:
    """Return the ``compare`` result for loading conformed, key-unique rows into an empty table, without a shuffle."""
    return df.withColumn("_hash", _hash(layout.columns)).selectExpr(
        "*",
        "true AS _held",
        "true AS _brought",
        "false AS _elsewhere",
        "0L AS _old_hash",
        "'added' AS _change",
    )


def summarize_partition_changes(diff: DataFrame, layout: Layout) -> DataFrame:
    """Aggregate ``compare`` results by ``partition_key``, using the ingestion log's column names.

    ``digest`` and ``old_digest`` are order-independent checksums of the partition after and before the load.
    """
    affected_time = (
        "IF(_brought OR _change IS NOT NULL, CAST(time AS TIMESTAMP_NTZ), NULL)"
    )
    agg_exprs = (
        "count_if(_brought) AS row_count",
        "count_if(_change = 'added') AS new_rows",
        "count_if(_change = 'replaced') AS replaced_rows",
        "count_if(_change = 'removed') AS removed_rows",
        "count_if(_held OR _elsewhere) AS stored_rows",
        "count(_change) > 0 AS changed",
        "bit_xor(IF(_held, _hash, 0)) AS digest",
        "bit_xor(zeroifnull(_old_hash)) AS old_digest",
        f"min({affected_time}) AS min_time",
        f"max({affected_time}) AS max_time",
    )
    changes = diff.groupBy(*layout.partition_by).agg(*map(F.expr, agg_exprs))
    return changes.withColumn("partition_key", layout.partition_folder()).drop(
        *layout.partition_by
    )
