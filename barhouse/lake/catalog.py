"""Register a lake's tables in Spark's built-in catalog for SQL access, without copying data or running a server.

The tables are external and their partitions are registered. Filters on a partition column therefore prune partitions
through the catalog without listing other directories, and joins on one use dynamic partition pruning.
"""

import re

from pyspark.sql import SparkSession

from barhouse import storage
from barhouse.functions.text import quoted
from barhouse.lake import layouts
from barhouse.lake.table import Lake, Table
from barhouse.workspace import new_temp_location

_DEFAULT_NAMED_LAYOUTS = (
    layouts.DAILY_BARS,
    layouts.INDEX_BARS,
    layouts.MINUTE_BARS,
    layouts.MINUTE_HISTORY,
    *map(layouts.period_bars, ("week", "month")),
    layouts.ADJUSTMENT_FACTORS,
    layouts.INSTRUMENTS,
    layouts.INGESTION_LOG,
    layouts.WATERMARKS,
    layouts.SENT_REQUESTS,
    layouts.REJECTED_RECORDS,
    layouts.FAILED_REPLIES,
    layouts.UNPUBLISHED_MINUTES,
    layouts.UNHEALTHY_PARTITIONS,
)


def _get_catalog_tables(lake: Lake) -> dict[str, Table]:
    folders = "\n".join(storage.iter_entry_names(lake.spark, lake.location("curated")))
    bar_widths = {
        *layouts.RESAMPLED_WIDTHS,
        *map(int, re.findall(r"(?m)^minute_bars_(\d+)m$", folders)),
    } - {1}
    layouts_by_name = {
        layout.name: layout
        for layout in (
            *_DEFAULT_NAMED_LAYOUTS,
            *map(layouts.resampled_minute_bars, sorted(bar_widths)),
        )
    }
    layouts_by_name["archived_minute_bars"] = layouts.ARCHIVED_MINUTE_BARS
    return {name: lake.table(layout) for name, layout in layouts_by_name.items()}


def register_lake(
    spark: SparkSession, lake_root: str, database: str = "lake"
) -> list[str]:
    """Register the lake's curated and meta tables as ``<database>.<table>``, and return their names.

    Tables that have not been loaded yet are empty. ``minute_bars_1m`` contains the replayed and published minute bars,
    ``minute_history`` the imported ones, and ``archived_minute_bars`` the bars per source archive. Call this again
    after a load to pick up new partitions and files. Nothing is written to the lake. Each database maps to one lake.
    """
    if not re.fullmatch(r"[A-Za-z_]\w*", database, re.ASCII):
        raise ValueError(f"{database!r} is not a plain name for a database")
    lake = Lake(spark, storage.qualify_path(spark, lake_root))
    placeholder_location = quoted(
        storage.qualify_path(spark, new_temp_location(spark, "database"))
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} COMMENT {quoted(lake.root)} LOCATION {placeholder_location}"
    )
    if spark.catalog.getDatabase(database).description != lake.root:
        raise ValueError(f"the database {database} is in use, but not for {lake.root}")
    tables = _get_catalog_tables(lake)
    for name, table in tables.items():
        _register_table(f"{database}.{name}", table)
    return list(tables)


def _register_table(name: str, table: Table) -> None:
    location = quoted(table.location)
    partition_columns = ", ".join(table.layout.partition_by)
    table.spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({table.layout.schema}) USING {table.layout.file_format}
            PARTITIONED BY ({partition_columns}) LOCATION {location}"""
    )
    if table.exists() and table.stored_partitioning() == table.layout.partition_by:
        # A minute-bar table's location is not determined until its first load.
        table.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        table.spark.catalog.recoverPartitions(name)
