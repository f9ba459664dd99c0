"""Ingestion metadata for the lake: the ingestion log and the watermark table.

Loads update both through their ``journal``. This module summarizes staged feeds, imports logs from external loaders,
and maintains the watermarks.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import BAR_KEY
from barhouse.functions.numbers import finite
from barhouse.lake.layouts import BAR_TABLE_NAMES, INGESTION_LOG, WATERMARKS, Layout
from barhouse.lake.table import Lake
from barhouse.operators.feeds import has_partition_keys

Feeds = Mapping[Layout, DataFrame]

_EXTERNAL = "foreign"
_TIME_BOUND_EXPRS = (
    "CAST(min(time) AS TIMESTAMP_NTZ) AS min_time",
    "CAST(max(time) AS TIMESTAMP_NTZ) AS max_time",
)


def _timestamp_literal(text: str | None) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def import_external_log(lake: Lake, entries: DataFrame) -> None:
    """Append an external loader's log entries, skipping those already imported (by ``entry_id`` and ``ingested_at``).

    Table names become directory names, which can't contain arbitrary text, so unknown tables share one partition.
    """
    log_table = lake.table(INGESTION_LOG)
    is_known_table = F.col("table_name").isin(BAR_TABLE_NAMES).eqNullSafe(True)
    entries = entries.withColumns(
        {
            "digest": F.xxhash64("entry_id", "ingested_at"),
            "table_name": F.when(is_known_table, F.col("table_name")).otherwise(
                _EXTERNAL
            ),
            "foreign_table": F.when(~is_known_table, F.col("table_name")),
        }
    )
    log_table.append(
        entries.join(log_table.read(), "digest", "left_anti")
        if log_table.exists()
        else entries
    )


def read_ingestion_log(lake: Lake) -> DataFrame:
    """Read the ingestion log, restoring the original table names of imported entries."""
    table_name = F.expr(f"IF(table_name = '{_EXTERNAL}', foreign_table, table_name)")
    return (
        lake.table(INGESTION_LOG)
        .read()
        .withColumn("table_name", table_name)
        .drop("foreign_table")
    )


def build_log_entries(feed: DataFrame, layout: Layout) -> DataFrame:
    """Compute a feed's row counts and time bounds per source and target table partition.

    Duplicate rows count once, and rows without partition keys are grouped under ``rejected``.
    """
    derived_columns = layout.derived()
    has_keys = has_partition_keys()
    partition_columns = [
        F.when(has_keys, derived_columns[name]).alias(name)
        for name in layout.partition_by
    ]
    distinct_rows = feed.select("seq", *BAR_KEY, "source", "ingested_at").distinct()
    entries = distinct_rows.groupBy(
        *partition_columns, F.expr("coalesce(source, 'unknown') AS source")
    ).agg(
        F.expr("bit_xor(xxhash64(seq, ingested_at)) AS digest"),
        F.expr("count(*) AS row_count"),
        *map(F.expr, _TIME_BOUND_EXPRS),
        F.expr("max(ingested_at) AS ingested_at"),
    )
    return entries.withColumn("folder", layout.partition_folder()).selectExpr(
        f"'{layout.name}' AS table_name",
        "coalesce(folder, 'rejected') AS partition_key",
        *entries.columns[len(partition_columns) :],
        "IF(folder IS NULL, 'rejected', 'ok') AS status",
        "IF(folder IS NULL, 'no time, or no exchange in the symbol', NULL) AS error_message",
    )


def update_ingestion_log(lake: Lake, feeds: Feeds) -> None:
    """Append log entries for each table's staged feed, counting every version of a row."""
    entries = reduce(
        DataFrame.unionByName,
        (build_log_entries(feed, layout) for layout, feed in feeds.items()),
    )
    lake.table(INGESTION_LOG).append_new(entries)


def summarize_ingestion_log(lake: Lake) -> DataFrame:
    """Aggregate the ingestion log across loads to one row per table, partition, source and status."""
    totals = (
        read_ingestion_log(lake)
        .groupBy("table_name", "partition_key", "source", "status")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("min(min_time) AS min_time"),
            F.expr("max(max_time) AS max_time"),
            F.expr("max_by(error_message, ingested_at) AS error_message"),
            F.expr("max(ingested_at) AS ingested_at"),
        )
    )
    return totals.selectExpr(
        "* EXCEPT (status, error_message, ingested_at)",
        "status",
        "error_message",
        "ingested_at",
    )


def update_watermarks(lake: Lake, feeds: Feeds) -> None:
    """Advance the watermark of each symbol and dataset. The dataset-level row has a null symbol.

    Watermarks never move backward, so a feed may contain only the latest load. ``days_behind`` shows how far
    each symbol lags behind its dataset.
    """
    for layout, feed in feeds.items():
        bars = feed.filter(has_partition_keys())
        if last_time := bars.selectExpr(
            "string(CAST(max(time) AS TIMESTAMP_NTZ))"
        ).first()[0]:
            advance_watermarks(lake, layout.name, bars, last_time)


def advance_watermarks(
    lake: Lake, dataset: str, bars: DataFrame, last_time: str | None
) -> str | None:
    """Rewrite a dataset's watermarks after loading ``bars`` up to ``last_time``, and return its overall watermark."""
    table = lake.table(WATERMARKS)
    candidates = bars.selectExpr(
        "symbol",
        "CAST(time AS TIMESTAMP_NTZ) AS last_time",
        "ingested_at AS updated_at",
    )
    table.recover()
    if dataset in table.leading_values():
        stored = (
            table.read({"dataset": [dataset]})
            .filter(F.col("dataset") == dataset)
            .select(candidates.columns)
        )
        dataset_watermark = stored.filter("symbol IS NULL").select(
            F.greatest("last_time", _timestamp_literal(last_time)).cast("string")
        )
        ((last_time,),) = dataset_watermark.collect()
        candidates = candidates.union(stored.filter("symbol IS NOT NULL"))
    watermarks = candidates.rollup("symbol").agg(
        F.expr("max(last_time) AS last_time"), F.expr("max(updated_at) AS updated_at")
    )
    extra_columns = {
        "dataset": F.lit(dataset),
        "days_behind": F.datediff(_timestamp_literal(last_time), "last_time"),
    }
    table.write(table.conform(watermarks.withColumns(extra_columns)), "overwrite")
    return last_time


def summarize_bars(bars: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute row count, distinct symbols, time bounds and total finite volume per group, to reconcile a rewrite."""
    return bars.groupBy(*group_by).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT symbol) AS symbol_count"),
        F.expr("min(time) AS min_time"),
        F.expr("max(time) AS max_time"),
        F.sum(finite("volume")).alias("volume"),
    )
