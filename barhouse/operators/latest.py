"""Deduplicate to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp_ntz"}


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row by ``order_by`` for each key, with ``aggregates`` computed over all of the key's rows.

    Nulls sort first, and tied rows must be exact duplicates. Every plan below reduces each key to one row per task
    before the shuffle, so a key with millions of versions costs no more than scanning it.
    """
    value_types = {
        name: data_type for name, data_type in df.dtypes if name not in key_cols
    }
    if (
        len(order_by) == 1
        and _FIXED_WIDTH_TYPES.issuperset(value_types.values())
        and value_types[order_by[0]] == "bigint"
    ):
        # Fixed-width buffers allow a hash aggregate, from which unused columns are pruned.
        sort_key = f"coalesce({order_by[0]}, {-(2**63)})"
        latest_values = [
            F.expr(f"max_by({name}, {sort_key}) AS {name}") for name in value_types
        ]
        return df.groupBy(*key_cols).agg(*latest_values, *aggregates)
    if not aggregates:
        return top_per_key(
            df, key_cols, [f"{name} DESC" for name in order_by], 1, "_place"
        ).drop("_place")
    latest_row = F.expr(
        f"max_by(struct({', '.join(value_types)}), struct({', '.join(order_by)})) AS _winner"
    )
    return (
        df.groupBy(*key_cols)
        .agg(latest_row, *aggregates)
        .select("*", "_winner.*")
        .drop("_winner")
    )


def top_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based row number in ``rank_col``.

    Spark applies limits of up to 1,000 within each task before the shuffle.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{row_number_sql} AS {rank_col}").filter(
        f"{rank_col} <= {limit}"
    )
