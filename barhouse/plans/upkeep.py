"""Plans for lake table maintenance: merges, file layout, ingestion logs and watermarks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.bars import BAR_KEY, MEASURES, PRICES
from barhouse.jobs import (
    feed_merge,
    lake_build,
    minute_import,
    replay,
    reply_loads,
    vendor_resolution,
)
from barhouse.lake import bookkeeping, compaction, history, queries
from barhouse.lake.archive_store import DEFAULT_PART_SIZE
from barhouse.lake.layouts import (
    DAILY_BARS,
    INGESTION_LOG,
    MINUTE_BARS,
    UNMAPPED_SYMBOLS,
    WATERMARKS,
)
from barhouse.lake.table import Lake
from barhouse.operators.feeds import has_partition_keys
from barhouse.operators.lookup import join_lookup
from barhouse.plans import inputs
from barhouse.plans import sql_fragments as sql
from barhouse.sources import market_bars
from barhouse.sources.deliveries import DAILY_FILES, MINUTE_FILES
from barhouse.sources.tables import read_table

DAILY_MEASURES = (*PRICES, "pre_close", "volume", "amount", "adj_factor")


def unify_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table by merging the staged feed, the archives and the service replies."""
    table = Lake.empty(spark).table(DAILY_BARS)
    table.overwrite(
        feed_merge.unify_feeds(
            read_table(spark, data_dir, "daily_feed"),
            inputs.read_importable_files(spark, data_dir, DAILY_FILES),
            read_table(spark, data_dir, "market_replies"),
        )
    )
    columns = (
        "symbol",
        "exchange",
        "time",
        *DAILY_MEASURES,
        "turnover_rate",
        "suspended",
    )
    return table.read().selectExpr(
        *columns, "source AS feed", "int(sightings) AS feed_count"
    )


def build_logged_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake from all vendor files and the service's daily replies, and return its ingestion log.

    Each row records what one of the four loads wrote to one partition, and the table's watermark after that load.
    """
    lake = Lake.empty(spark)
    lake_build.load_all(
        inputs.read_import_folders(spark, data_dir),
        read_table(spark, data_dir, "market_replies"),
        lake,
    )
    load_no = (
        F.array_position(F.lit(list(lake_build.BUILD_LOADS)), F.col("source"))
        .cast("int")
        .alias("load_no")
    )
    log_entries = lake.table(INGESTION_LOG).read().filter("status = 'ok'")
    return log_entries.select(
        load_no,
        "table_name",
        "partition_key",
        "row_count",
        "new_rows",
        "min_time",
        "max_time",
        "watermark",
    )


def consolidate_minute_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archives, replies and the staged feed into one lake, compact it, and return all minute bars."""
    lake = Lake.empty(spark)
    minute_import.import_minute_files(
        inputs.read_importable_files(spark, data_dir, MINUTE_FILES), lake
    )
    raw_layer = reply_loads.get_raw_layer(lake)
    raw_layer.land(
        market_bars.filter_by_period(
            read_table(spark, data_dir, "market_replies"), market_bars.ONE_MINUTE
        )
    )
    replay.replay_minutes(spark, raw_layer.table.location, lake.root)
    feed_merge.publish_feed(
        read_table(spark, data_dir, "minute_feed"), lake, MINUTE_BARS
    )
    history.fold_history(lake)
    compaction.compact(lake.table(MINUTE_BARS))
    return queries.read_all_minutes(lake)


def resolve_vendor_bars(
    spark: SparkSession, data_dir: str, preferred: Sequence[str] = ()
) -> DataFrame:
    """Resolve each daily bar to the version whose close most vendors agree on, and include the vote results."""
    lake = Lake.empty(spark)
    recorded_replies = [
        read_table(spark, data_dir, name)
        for name in ("market_replies", "backfill_replies")
    ]
    vendor_resolution.resolve_vendors(recorded_replies, lake, preferred)
    vote_exprs = (
        "support",
        "sightings AS vendor_count",
        "sightings > 1 AND support < sightings AS disputed",
        "overruled",
    )
    return (
        lake.table(DAILY_BARS)
        .read()
        .selectExpr(*BAR_KEY, "source", "reply_id", *MEASURES, *vote_exprs)
    )


def merge_daily_corrections(
    spark: SparkSession, data_dir: str, since: date = date(2024, 1, 1)
) -> DataFrame:
    """Load the daily bars ingested before ``since``, upsert the later ones, and report each row's merge action."""
    feed = read_table(spark, data_dir, "daily_feed")
    lake = Lake.empty(spark)
    is_initial_load = F.expr(f"ingested_at < TIMESTAMP_NTZ '{since}'")
    feed_merge.upsert_feed(feed.filter(is_initial_load), lake.table(DAILY_BARS))
    rewritten_partitions = feed_merge.apply_corrections(
        feed.filter(~is_initial_load), lake, "corrections"
    )

    bars = join_lookup(
        lake.table(DAILY_BARS).read(),
        rewritten_partitions,
        DAILY_BARS.partition_by,
        "left",
        is_stored=True,
    )
    return bars.selectExpr(
        *("symbol", "exchange", "time", "seq", *DAILY_MEASURES, "source"),
        "CASE WHEN load_id IS NULL THEN 'kept' WHEN replaced THEN 'updated' ELSE 'inserted' END AS action",
        "count IS NOT NULL AS partition_rewritten",
    )


MERGE_DAILY_CORRECTIONS_SQL = f"""
SELECT symbol, exchange, time, seq, {", ".join(DAILY_MEASURES)}, source,
       CASE WHEN NOT is_new THEN 'kept' WHEN bool_and(is_new) OVER (PARTITION BY symbol, time) THEN 'inserted'
            ELSE 'updated' END AS action,
       bool_or(is_new) OVER (PARTITION BY exchange, date_trunc('month', time)) AS partition_rewritten
FROM (SELECT *, ingested_at >= '2024-01-01' AS is_new FROM {sql.placeable("daily_feed")})
QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY is_new DESC, seq DESC) = 1"""


def canonicalize_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bars with canonical symbols. Unmapped symbols are written to an error table."""
    feed = read_table(spark, data_dir, "daily_feed").select(*BAR_KEY, "seq", *MEASURES)
    unmapped = feed_merge.count_unmapped_symbols(feed).withColumn(
        "dataset", F.lit(DAILY_BARS.name)
    )
    Lake.empty(spark).table(UNMAPPED_SYMBOLS).append(unmapped)
    bars = feed_merge.merge_symbol_variants(feed)
    return bars.select(
        "symbol", "exchange", "time", "raw_symbol", "spellings", "seq", *MEASURES
    )


CANONICALIZE_SYMBOLS_SQL = rf"""
WITH parts AS (
    SELECT *, regexp_extract(translate({sql.trim_sql("symbol")}, 'beghjsxz', 'BEGHJSXZ'),
                             '^(SH|SZ|BJ)?(\d{{6,}})(\.[A-Z]*)?$', ['head', 'code', 'tail']) AS part
    FROM daily_feed WHERE time IS NOT NULL),
mapped AS (
    SELECT *, CASE WHEN part.head <> '' THEN IF(part.tail = '', part.head, NULL)
                   WHEN part.tail IN ('.SH', '.XSHG') THEN 'SH'
                   WHEN part.tail IN ('.SZ', '.XSHE') THEN 'SZ'
                   WHEN part.tail IN ('.BJ', '.BJSE') THEN 'BJ'
                   WHEN part.tail IN ('', '.') THEN {sql.infer_exchange_sql("part.code")} END AS exchange
    FROM parts)
SELECT part.code || '.' || exchange AS symbol, exchange, time, mapped.symbol AS raw_symbol,
       count(DISTINCT mapped.symbol) OVER bar AS spellings, seq, {sql.MEASURE_COLUMNS}
FROM mapped WHERE exchange IS NOT NULL
WINDOW bar AS (PARTITION BY part.code, exchange, time)
QUALIFY seq = max(seq) OVER bar"""


def write_minute_parts(
    spark: SparkSession, data_dir: str, part_size: int = DEFAULT_PART_SIZE
) -> DataFrame:
    """Write the current minute bars to sorted files of ``part_size`` rows, and return each file's key range."""
    table = Lake.empty(spark).table(MINUTE_BARS)
    table.overwrite(inputs.read_minute_series(spark, data_dir), part_size=part_size)
    return compaction.describe_parts(table)


WRITE_MINUTE_PARTS_SQL = f"""
SELECT trade_date, exchange, (position // {DEFAULT_PART_SIZE})::INT AS part_no, count(*) AS row_count,
       arg_min(symbol, position) AS first_symbol, arg_min(time, position) AS first_time,
       arg_max(symbol, position) AS last_symbol, arg_max(time, position) AS last_time
FROM (SELECT *, time::DATE AS trade_date,
             row_number() OVER (PARTITION BY time::DATE, exchange ORDER BY symbol, time) - 1 AS position
      FROM {sql.MINUTES})
GROUP BY ALL"""


def compact_minute_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the minute feed in batches, compact the table, and summarize each partition."""
    table = Lake.empty(spark).table(MINUTE_BARS)
    feed = read_table(spark, data_dir, "minute_feed").filter(has_partition_keys())
    compaction.append_loads(table, feed, load=["source", "date(ingested_at)"])
    file_counts = compaction.compact(table)
    partition_columns = list(MINUTE_BARS.partition_by)
    return bookkeeping.summarize_bars(table.read(), partition_columns).join(
        file_counts, partition_columns
    )


def _read_feeds(spark: SparkSession, data_dir: str) -> bookkeeping.Feeds:
    return {
        DAILY_BARS: read_table(spark, data_dir, "daily_feed"),
        MINUTE_BARS: read_table(spark, data_dir, "minute_feed"),
    }


def ingestion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and summarize the ingestion log for the daily and minute feeds."""
    lake = Lake.empty(spark)
    bookkeeping.update_ingestion_log(lake, _read_feeds(spark, data_dir))
    return bookkeeping.summarize_ingestion_log(lake)


_FEEDS_SQL = """(
    SELECT 'daily_bars' AS dataset, seq, symbol, time::TIMESTAMP AS time, source, ingested_at FROM daily_feed
    UNION SELECT 'minute_bars_1m', seq, symbol, time, source, ingested_at FROM minute_feed)"""

INGESTION_LOG_SQL = f"""
WITH placed AS (
    SELECT *, {sql.EXCHANGE} AS exchange,
           coalesce(IF(dataset = 'daily_bars', 'exchange=' || exchange || strftime(time, '/year=%Y/month=%m'),
                       strftime(time, 'trade_date=%Y-%m-%d/exchange=') || exchange), 'rejected') AS partition_key
    FROM {_FEEDS_SQL})
SELECT dataset AS table_name, partition_key, coalesce(source, 'unknown') AS source, count(*) AS row_count,
       min(time) AS min_time, max(time) AS max_time, IF(partition_key = 'rejected', 'rejected', 'ok') AS status,
       IF(partition_key = 'rejected', 'no time, or no exchange in the symbol', NULL) AS error_message,
       max(ingested_at) AS ingested_at
FROM placed GROUP BY ALL"""


def watermark_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest loaded bar time for the daily and minute feeds, per feed and per symbol."""
    lake = Lake.empty(spark)
    bookkeeping.update_watermarks(lake, _read_feeds(spark, data_dir))
    return lake.table(WATERMARKS).read()


WATERMARK_TABLE_SQL = f"""
SELECT dataset, symbol, max(time) AS last_time, max(ingested_at) AS updated_at,
       ((max(max(time)) OVER (PARTITION BY dataset))::DATE - max(time)::DATE)::INT AS days_behind
FROM {sql.placeable(_FEEDS_SQL)}
GROUP BY GROUPING SETS ((dataset, symbol), (dataset))"""
