"""Lake maintenance across incremental loads: history, derived tables, audits and catalog registration."""

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.analytics.event_days import summarize_boards_on_event_days
from barhouse.functions.bars import BAR_KEY, MEASURES
from barhouse.jobs import derived_tables, feed_merge
from barhouse.jobs.file_import import import_files
from barhouse.jobs.log_repair import repair_log
from barhouse.jobs.minute_import import import_minute_files
from barhouse.lake import bookkeeping
from barhouse.lake.catalog import register_lake
from barhouse.lake.journal import last_load_no
from barhouse.lake.layouts import (
    BAR_TABLE_NAMES,
    DAILY_BARS,
    INDEX_BARS,
    MINUTE_BARS,
    MINUTE_HISTORY,
    resampled_minute_bars,
)
from barhouse.lake.table import Lake
from barhouse.plans import inputs
from barhouse.plans import sql_fragments as sql
from barhouse.quality.lake_health import audit_lake
from barhouse.sources.deliveries import INDEX_FILES, MINUTE_FILES, get_current_files
from barhouse.sources.tables import read_table
from barhouse.workspace import stored


def _build_legacy_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.empty(spark)
    for feed_name, layout in (("daily_feed", DAILY_BARS), ("minute_feed", MINUTE_BARS)):
        feed_merge.upsert_feed(
            read_table(spark, data_dir, feed_name), lake.table(layout)
        )
    bookkeeping.import_external_log(lake, read_table(spark, data_dir, "load_log"))
    return lake


def lake_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds into a lake and audit it against the legacy ingestion log."""
    return audit_lake(spark, _build_legacy_lake(spark, data_dir).root)


LAKE_HEALTH_SQL = f"""
WITH keys AS (
    SELECT 'daily_bars' AS table_name, 'exchange=' || exchange || strftime(time, '/year=%Y/month=%m') AS partition_key
    FROM {sql.DAILY}
    UNION ALL SELECT 'minute_bars_1m', strftime(time, 'trade_date=%Y-%m-%d/exchange=') || exchange FROM {sql.MINUTES}),
held AS (SELECT *, count(*) AS keys FROM keys GROUP BY ALL),
logged AS (
    SELECT table_name, partition_key, sum(new_rows) FILTER (status = 'ok')::BIGINT AS added,
           count(*) FILTER (status = 'ok') AS sound, count(*) AS entries
    FROM load_log WHERE table_name IS NOT NULL AND partition_key IS NOT NULL GROUP BY ALL)
SELECT table_name, partition_key, coalesce(keys, 0) AS stored_keys, coalesce(added, 0) AS logged_keys,
       coalesce(sound, 0) AS ok_entries, coalesce(entries - sound, 0) AS other_entries,
       stored_keys - logged_keys AS difference,
       CASE WHEN difference = 0 THEN 'ok' WHEN keys IS NULL THEN 'missing' WHEN ok_entries = 0 THEN 'unlogged'
            WHEN difference > 0 THEN 'surplus' ELSE 'short' END AS health
FROM held FULL JOIN logged USING (table_name, partition_key)"""


def repair_ingestion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the legacy ingestion log with the two stored feeds and return the correcting entries."""
    return repair_log(spark, _build_legacy_lake(spark, data_dir).root)


REPAIR_INGESTION_LOG_SQL = f"""
SELECT table_name, partition_key,
       CASE WHEN difference > 0 THEN 'grown' WHEN difference < 0 THEN 'shrunk' ELSE 'unverified' END AS finding,
       greatest(difference, 0) AS new_rows, greatest(-difference, 0) AS removed_rows, stored_keys AS stored_rows
FROM ({LAKE_HEALTH_SQL})
WHERE table_name IN {tuple(BAR_TABLE_NAMES)} AND (difference <> 0 OR stored_keys > 0)"""


def maintain_minute_history(
    spark: SparkSession,
    data_dir: str,
    run_times_ms: Sequence[int] = (1_709_740_800_000, 1_710_000_000_000),
) -> DataFrame:
    """Import the minute archives incrementally and return the history table's change log.

    Each run imports the files delivered before its time in ``run_times_ms``, and a final run imports all files.
    The result has one row per run, date and exchange in which a bar was added, replaced or removed.
    """
    lake = Lake.empty(spark)
    deliveries = read_table(spark, data_dir, "minute_archives")
    runs_with_changes = []
    for run_no, run_deliveries in enumerate(
        [
            *(deliveries.filter(f"mtime_ms < {time_ms}") for time_ms in run_times_ms),
            deliveries,
        ],
        1,
    ):
        files = get_current_files(run_deliveries, MINUTE_FILES)
        if (
            not files.isEmpty()
            and import_minute_files(
                files, lake, keep_history=True
            ).history.changed_partitions
        ):
            runs_with_changes.append(run_no)
    entries = bookkeeping.read_ingestion_log(lake).filter(
        F.col("table_name") == MINUTE_HISTORY.name
    )
    run_no = F.element_at(F.lit(runs_with_changes).cast("array<int>"), F.col("load_no"))
    entries = entries.filter("new_rows + replaced_rows + removed_rows > 0")
    return entries.withColumns(
        MINUTE_HISTORY.partition_values() | {"run_no": run_no}
    ).selectExpr(
        "run_no",
        *MINUTE_HISTORY.partition_by,
        "new_rows AS added",
        "replaced_rows AS replaced",
        "removed_rows AS removed",
        "stored_rows",
        "files",
    )


def refresh_derived_bars(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[datetime, datetime] = (
        datetime(2024, 1, 3, 10, 3, 30),
        datetime(2024, 1, 9),
    ),
) -> DataFrame:
    """Return the five- and fifteen-minute bars changed by each load of the minute feed, as of that load.

    The feed is split into three batches by ingestion time. The second batch is replayed at the end, which is a no-op.
    """
    lake, changes = Lake.empty(spark), []
    batches = inputs.split_into_loads(
        read_table(spark, data_dir, "minute_feed"), "ingested_at", cutoffs
    )
    for load_no, batch in enumerate([*batches, batches[1]], 1):
        previous_load_no = last_load_no(lake, MINUTE_BARS.name)
        feed_merge.publish_feed(batch, lake, MINUTE_BARS)
        columns = (f"{load_no} AS load_no", "minutes", *BAR_KEY, *MEASURES, "bar_count")
        resampled_dfs = (
            lake.table(resampled_minute_bars(minutes))
            .read()
            .withColumn("minutes", F.lit(minutes))
            for minutes in derived_tables.refresh_resampled_minutes(lake)
        )
        changed_bars = reduce(DataFrame.union, resampled_dfs).filter(
            f"changed_in > {previous_load_no}"
        )
        changes.append(stored(changed_bars.selectExpr(*columns), "changed-bars"))
    return reduce(DataFrame.union, changes)


REFRESH_DERIVED_BARS_SQL = f"""
WITH loaded AS (
    SELECT *, CASE WHEN ingested_at < '2024-01-03 10:03:30' THEN 1 WHEN ingested_at < '2024-01-09' THEN 2 ELSE 3 END
              AS came_in
    FROM {sql.finite(sql.placeable("minute_feed"))}),
states AS (
    SELECT load_no::INT AS load_no, symbol, time, {sql.MEASURE_COLUMNS}
    FROM loaded JOIN range(1, 4) AS r(load_no) ON came_in <= load_no
    QUALIFY row_number() OVER (PARTITION BY load_no, symbol, time ORDER BY seq DESC) = 1),
compared AS (
    SELECT *, [{sql.MEASURE_COLUMNS}] IS DISTINCT FROM lag([{sql.MEASURE_COLUMNS}]) OVER (PARTITION BY symbol, time ORDER BY load_no) AS changed
    FROM states)
SELECT load_no, minutes, symbol, bucket AS time, {sql.BAR_AGGREGATES}, count(*) AS bar_count
FROM (SELECT *, {sql.bucket_end_sql("minutes")} AS bucket FROM (SELECT *, unnest([5, 15]) AS minutes FROM compared))
GROUP BY load_no, minutes, symbol, bucket HAVING bool_or(changed)"""


def query_event_days(
    spark: SparkSession, data_dir: str, index: str = "000777.SH"
) -> DataFrame:
    """Summarize trading by board on the day of each week's largest index move.

    Builds a lake and registers it in the catalog so that it can be queried with SQL.
    """
    lake = Lake.empty(spark)
    database = f"lake_{uuid.uuid4().hex}"
    feed_merge.upsert_feed(
        read_table(spark, data_dir, "minute_feed"), lake.table(MINUTE_BARS)
    )
    derived_tables.upsert_instruments(read_table(spark, data_dir, "instruments"), lake)
    import_files(
        inputs.read_importable_files(spark, data_dir, INDEX_FILES),
        INDEX_FILES,
        lake,
        INDEX_BARS,
    )
    register_lake(spark, lake.root, database)
    return summarize_boards_on_event_days(spark, database, index)
