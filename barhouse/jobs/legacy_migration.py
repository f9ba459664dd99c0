"""Migrate a daily table that legacy loaders wrote in two schemas, with dates stored as strings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barhouse import storage
from barhouse.errors import EmptyInputError, MigrationError
from barhouse.functions.symbols import has_exchange
from barhouse.functions.times import file_date
from barhouse.lake.journal import merge_and_log
from barhouse.lake.layouts import DAILY_BARS, UNMIGRATED_ROWS
from barhouse.lake.table import Lake
from barhouse.operators.latest import latest_per_key
from barhouse.sources.deliveries import DAILY_FILES, VENDOR_NAMES
from barhouse.workspace import checkpointed

# For each legacy layout, maps the lake's measure names to the column names in the legacy files.
LEGACY_COLUMN_MAPPINGS = {
    "archive": {name: VENDOR_NAMES.get(name, name) for name in DAILY_FILES.measures},
    "service": {
        name: name
        for name in ("open", "high", "low", "close", "volume", "amount", "settle")
    }
    | {"open_interest": "openInterest"},
}

# The layouts use different names for the traded amount. If a file lacks that column, the reader fills in this
# sentinel instead of null, which distinguishes a missing column from a null value without reading a footer twice.
_MISSING_SENTINEL = "-1.2345678987654321E-300D"
_LOAD_PREFIX = "migrated:"

log = logging.getLogger(__name__)


def read_legacy_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the legacy files using the lake's column names, adding ``file``, ``row_no``, ``folder`` and ``layout``.

    ``reason`` is null for valid rows. Otherwise it names the invalid field: ``layout``, ``symbol`` or ``time``.
    """
    amount_columns = {
        layout: mapping["amount"] for layout, mapping in LEGACY_COLUMN_MAPPINGS.items()
    }
    schema = StructType().add("symbol", "string").add("time", "string")
    for name in dict.fromkeys(
        name for mapping in LEGACY_COLUMN_MAPPINGS.values() for name in mapping.values()
    ):
        schema.add(
            name,
            "double",
            metadata=(
                {"EXISTS_DEFAULT": _MISSING_SENTINEL}
                if name in amount_columns.values()
                else None
            ),
        )
    # Recursive lookup disables partition discovery, so it does not matter whether a file also has an exchange column.
    legacy_df = spark.read.schema(schema).parquet(location, recursiveFileLookup=True)
    layout_cases = " ".join(
        f"WHEN {column} IS DISTINCT FROM {_MISSING_SENTINEL} THEN '{name}'"
        for name, column in amount_columns.items()
    )
    legacy_df = legacy_df.selectExpr(
        "*",
        f"CASE {layout_cases} END AS layout",
        f"substring_index(_metadata.file_path, '/{DAILY_BARS.folder}/', -1) AS file",
        "_metadata.row_index AS row_no",
    )

    def build_measure_expr(name: str) -> str:
        cases = " ".join(
            f"WHEN '{layout}' THEN {mapping.get(name, 'NULL')}"
            for layout, mapping in LEGACY_COLUMN_MAPPINGS.items()
        )
        return f"CASE layout {cases} END AS {name}"

    measures = dict.fromkeys(
        name for mapping in LEGACY_COLUMN_MAPPINGS.values() for name in mapping
    )
    folder_expr = "regexp_replace(file, '/?[^/]*$', '') AS folder"
    renamed_df = legacy_df.selectExpr(
        "symbol",
        "time AS time_text",
        "layout",
        "file",
        "row_no",
        folder_expr,
        *map(build_measure_expr, measures),
    )
    reason = F.when(F.col("layout").isNull(), "layout")
    reason = reason.when(~has_exchange("symbol").eqNullSafe(True), "symbol").when(
        F.col("time").isNull(), "time"
    )
    return renamed_df.withColumn("time", file_date("time_text")).withColumn(
        "reason", reason
    )


def migrate_daily_table(
    spark: SparkSession, legacy_root: str, lake_root: str
) -> DataFrame:
    """Copy a legacy lake's daily bars into a new lake, with the legacy file's layout as their ``source``.

    The legacy lake is not modified. Invalid rows are quarantined in an error table, as are all but the last row of a
    duplicate key. Returns ``rows_read``, ``rows_written`` and ``rows_set_aside`` per legacy ``folder``, counted from
    the stored data, and raises ``MigrationError`` if the counts do not reconcile.
    """
    legacy_path = Lake(spark, legacy_root).location(DAILY_BARS.folder)
    lake = Lake(spark, lake_root)
    table = lake.table(DAILY_BARS)
    error_table = lake.table(UNMIGRATED_ROWS)
    if storage.qualify_path(spark, legacy_path) == storage.qualify_path(
        spark, table.location
    ):
        raise ValueError("the new lake needs a root of its own")
    if not storage.exists(spark, legacy_path):
        raise EmptyInputError(f"there is no table at {legacy_path}")

    legacy_df = read_legacy_table(spark, legacy_path)
    row_id_columns = ["file", "row_no"]
    bars = checkpointed(
        latest_per_key(
            legacy_df.filter("reason IS NULL"), DAILY_BARS.key, row_id_columns
        )
    )
    rejected_df = legacy_df.select(*UNMIGRATED_ROWS.columns).join(
        bars.select(row_id_columns), row_id_columns, "left_anti"
    )
    error_table.append_new(rejected_df.fillna("repeated", "reason"))
    lineage = {
        "source": F.col("layout"),
        "load_id": F.concat(F.lit(_LOAD_PREFIX), "folder"),
    }
    merge_and_log(lake, DAILY_BARS, "migration", bars.withColumns(lineage))

    migrated_df = table.read().filter(F.col("load_id").startswith(_LOAD_PREFIX))
    row_flags = (
        legacy_df.selectExpr("folder", "1 AS read", "0 AS written", "0 AS set_aside")
        .union(
            migrated_df.selectExpr(
                f"substr(load_id, {len(_LOAD_PREFIX) + 1})", "0", "1", "0"
            )
        )
        .union(error_table.read().selectExpr("folder", "0", "0", "1"))
    )
    aggregates = (F.sum(name).alias(f"rows_{name}") for name in row_flags.columns[1:])
    reconciliation = checkpointed(row_flags.groupBy("folder").agg(*aggregates))
    if mismatches := reconciliation.filter(
        "rows_read <> rows_written + rows_set_aside"
    ).take(5):
        raise MigrationError(f"rows do not add up in {mismatches}")
    if rejected_count := reconciliation.selectExpr("sum(rows_set_aside)").first()[0]:
        log.warning(
            "%d rows were not migrated; see %s", rejected_count, error_table.location
        )
    return reconciliation
