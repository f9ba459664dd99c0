"""Size-aware operators that measure their input first and use a fast path if it is small."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barhouse import storage
from barhouse.functions.text import is_one_of, quoted_list
from barhouse.operators.lookup import broadcast_if_small
from barhouse.workspace import checkpointed

MAX_LISTED_KEYS = 10_000

# Spark creates one scan task per 4 MB until every core has a task.
_BYTES_PER_SCAN_TASK = 4 << 20


def listed_keys(
    rows: DataFrame, key_cols: Sequence[str], max_keys: int = MAX_LISTED_KEYS
) -> list[Row] | None:
    """Collect the distinct non-null keys of ``rows`` as strings, or return None if there are more than ``max_keys``."""
    distinct_keys = rows.select(*key_cols).dropna().distinct()
    keys = distinct_keys.selectExpr(
        *(f"string({name}) AS {name}" for name in key_cols)
    ).take(max_keys + 1)
    return keys if len(keys) <= max_keys else None


def is_in_keys(key_cols: Sequence[str], keys: list[Row]) -> Column:
    """Return a predicate for rows whose key is in ``keys``, as collected by ``listed_keys``."""
    cast_exprs = [f"string({name})" for name in key_cols]
    if len(key_cols) == 1 or not keys:
        return is_one_of(cast_exprs[0], (key[0] for key in keys))
    array_literals = ", ".join(f"array({quoted_list(key)})" for key in keys)
    return F.expr(f"array({', '.join(cast_exprs)}) IN ({array_literals})")


def filter_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    key_cols: Sequence[str],
    max_keys: int = MAX_LISTED_KEYS,
) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``.

    A small key set becomes a filter, which enables file skipping and partition pruning. A large one uses a
    semi join, broadcasting the keys if they are small enough to avoid shuffling ``rows``.
    """
    keys = listed_keys(keys_df, key_cols, max_keys)
    return (
        semi_join(rows, keys_df, key_cols)
        if keys is None
        else rows.filter(is_in_keys(key_cols, keys))
    )


def semi_join(
    rows: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``, preserving column order."""
    distinct_keys = broadcast_if_small(
        checkpointed(keys_df.select(*key_cols).distinct())
    )
    return rows.join(distinct_keys, list(key_cols), "left_semi").select(rows.columns)


def exclude_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    key_cols: Sequence[str],
    max_keys: int = MAX_LISTED_KEYS,
) -> DataFrame:
    """Return the rows whose key is not in ``keys_df`` (the inverse of ``filter_by_keys``). Keys must not be null."""
    if (keys := listed_keys(keys_df, key_cols, max_keys)) is not None:
        return rows.filter(~is_in_keys(key_cols, keys))
    distinct_keys = broadcast_if_small(
        checkpointed(keys_df.select(*key_cols).distinct())
    )
    return rows.join(distinct_keys, list(key_cols), "left_anti").select(rows.columns)


def spread_if_small(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if the input files are too small for a fully parallel scan.

    Packed payloads need far more processing per byte than Spark assumes. Larger inputs are not shuffled.
    """
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    # Keep the paths in the JVM until the file count is known to be small; DataFrame.inputFiles fetches them one by one.
    input_files = [] if rows.isStreaming else rows._jdf.inputFiles()
    if not 0 < len(input_files) < parallelism:
        return rows
    total_bytes = sum(storage.file_size(spark, unquote(path)) for path in input_files)
    return (
        rows.repartition(parallelism)
        if total_bytes < parallelism * _BYTES_PER_SCAN_TASK
        else rows
    )
