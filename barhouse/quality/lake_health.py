"""Audit a lake against its own ingestion log."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.bars import BAR_KEY
from barhouse.functions.times import EXCHANGE_ZONE
from barhouse.lake.bookkeeping import read_ingestion_log
from barhouse.lake.layouts import BAR_TABLE_NAMES, MINUTE_BARS, UNHEALTHY_PARTITIONS
from barhouse.lake.table import Lake, Table
from barhouse.workspace import checkpoint_with_metrics

_COUNT_COLUMNS = ("stored_keys", "logged_keys", "ok_entries", "other_entries")
_HEALTH_SQL = """CASE WHEN difference = 0 THEN 'ok' WHEN stored_keys = 0 THEN 'missing' WHEN ok_entries = 0 THEN 'unlogged'
                  WHEN difference > 0 THEN 'surplus' ELSE 'short' END AS health"""

log = logging.getLogger(__name__)


def audit_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """Report the ``health`` of each ``table_name`` and ``partition_key`` that has a bar or a log entry.

    ``stored_keys`` counts the distinct (symbol, time) pairs in the partition's files. ``logged_keys`` is the number its
    ``ok_entries`` added minus the number they removed; ``other_entries`` have any other status and add no keys. Health
    is ``ok`` if the counts match. Otherwise it is ``missing`` if nothing is stored, ``unlogged`` if no entry is ok, or
    else ``surplus`` or ``short`` if more or fewer keys are stored than logged. Entries without a partition are ignored.

    Unhealthy partitions are appended to an error table with the audit timestamp. Nothing else is written.
    """
    lake = Lake(spark, lake_root)
    stored_counts = (
        _count_stored_keys(name, tables)
        for name in BAR_TABLE_NAMES
        if (tables := lake.tables_named(name))
    )
    all_counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        stored_counts,
        _read_logged_key_counts(lake),
    )
    totals = all_counts.groupBy("table_name", "partition_key").agg(
        *(F.expr(f"zeroifnull(sum({column})) AS {column}") for column in _COUNT_COLUMNS)
    )
    report = totals.selectExpr(
        "*", "stored_keys - logged_keys AS difference", _HEALTH_SQL
    )
    report, metrics = checkpoint_with_metrics(
        report, "count_if(health <> 'ok') AS unhealthy"
    )
    if metrics["unhealthy"]:
        error_table = lake.table(UNHEALTHY_PARTITIONS)
        now = datetime.now(EXCHANGE_ZONE).replace(tzinfo=None)
        error_table.append(
            report.filter("health <> 'ok'").withColumn("audited_at", F.lit(str(now)))
        )
        log.warning(
            "%d partitions disagree with the ingestion log; see %s",
            metrics["unhealthy"],
            error_table.location,
        )
    return report


def _count_stored_keys(table_name: str, tables: list[Table]) -> DataFrame:
    """Count distinct keys per partition. Both kinds of minute bars are logged as one table, by date and exchange."""
    layout = MINUTE_BARS if table_name == MINUTE_BARS.name else tables[0].layout
    keys = reduce(
        DataFrame.union,
        (table.read().select(*layout.partition_by, *BAR_KEY) for table in tables),
    )
    counts = (
        keys.filter("symbol IS NOT NULL")
        .distinct()
        .groupBy(*layout.partition_by)
        .count()
    )
    id_cols = F.lit(table_name).alias("table_name"), layout.partition_folder().alias(
        "partition_key"
    )
    return counts.select(*id_cols, F.expr("count AS stored_keys"))


def _read_logged_key_counts(lake: Lake) -> DataFrame:
    return (
        read_ingestion_log(lake)
        .filter("table_name IS NOT NULL AND partition_key IS NOT NULL")
        .selectExpr(
            "table_name",
            "partition_key",
            "0L AS stored_keys",
            "IF(status = 'ok', zeroifnull(new_rows) - zeroifnull(removed_rows), 0) AS logged_keys",
            "IF(status = 'ok', 1, 0) AS ok_entries",
            "IF(status = 'ok', 0, 1) AS other_entries",
        )
    )
