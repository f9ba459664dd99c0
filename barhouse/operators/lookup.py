"""Join a large DataFrame to a lookup table of any size on a potentially skewed key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from barhouse.workspace import checkpointed, checkpoint_with_metrics

MAX_BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 2_000_000


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's in-memory size: an 8-byte slot plus any variable-length data it references."""
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            16,
        )
    if isinstance(data_type, ArrayType):
        element_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, element: acc
            + _estimate_value_bytes(element, data_type.elementType),
        )
        return F.coalesce(element_bytes, F.lit(0)) + 24
    if isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        return _estimate_value_bytes(
            F.map_keys(value), keys_type
        ) + _estimate_value_bytes(F.map_values(value), values_type)
    return 8


def _estimate_total_bytes(df: DataFrame) -> Column:
    return F.zeroifnull(
        F.sum(
            sum(
                (
                    _estimate_value_bytes(df[field.name], field.dataType)
                    for field in df.schema
                ),
                F.lit(16),
            )
        )
    )


def measured_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` from its row count and value lengths."""
    return df.select(_estimate_total_bytes(df)).first()[0]


def checkpoint_for_joins(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, measuring its size in the same pass, and add a broadcast hint if it is small enough."""
    df, metrics = checkpoint_with_metrics(df, _estimate_total_bytes(df).alias("bytes"))
    return F.broadcast(df) if metrics["bytes"] <= MAX_BROADCAST_BYTES else df


def broadcast_if_small(
    df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. This scans ``df``, so it should be cheap to read again."""
    return F.broadcast(df) if measured_bytes(df) <= max_broadcast_bytes else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
    is_stored: bool = False,
) -> DataFrame:
    """Perform an ``inner`` or ``left`` equi-join with a lookup table that has few rows per key.

    The lookup is eagerly checkpointed, unless ``is_stored`` is set, then measured and broadcast if small enough.
    Otherwise a shuffle join is used, and each hot key is salted in proportion to its row count.
    """
    join_keys, lookup = list(join_keys), lookup if is_stored else checkpointed(lookup)
    if measured_bytes(lookup) <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup), join_keys, how)

    # Safe to broadcast: there is at most one hot key per `rows_per_salt` rows, so hot keys do not outnumber tasks.
    salt_counts = df.groupBy(join_keys).agg(
        F.expr(f"ceil(count(*) / {rows_per_salt}) AS _salts")
    )
    hot_keys = F.broadcast(checkpointed(salt_counts.filter("_salts > 1")))
    salted_df, replicated_lookup = (
        side.join(hot_keys, join_keys, "left").selectExpr(
            "* EXCEPT (_salts)", f"{salt_sql} AS _salt"
        )
        for side, salt_sql in (
            (df, "pmod(spark_partition_id(), coalesce(_salts, 1))"),
            (lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))"),
        )
    )
    return salted_df.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")
