"""Plans for building symbol universes, planning sync requests and syncing from recorded replies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.bars import BAR_KEY, MEASURES
from barhouse.functions.times import day_key
from barhouse.jobs import backfill, derived_tables, feed_merge, sync, sync_planning
from barhouse.lake.layouts import DAILY_BARS
from barhouse.lake.state import DAILY_WATERMARK, Watermark
from barhouse.lake.table import Lake
from barhouse.plans import checking, inputs
from barhouse.plans import sql_fragments as sql
from barhouse.sources.service import RecordedService
from barhouse.sources.tables import read_table
from barhouse.sources.universe import discover_symbols, read_symbol_file

SYNCED_COLUMNS = ("symbol", "exchange", "time", *MEASURES, "settle", "open_interest")

# A recorded service can't fail mid-sync, so there is no benefit to committing less than a year at a time.
_MONTHS_PER_COMMIT = 12


def _build_recorded_service(
    spark: SparkSession,
    data_dir: str,
    replies_table: str = "market_replies",
    only_asked: bool = False,
) -> RecordedService:
    return RecordedService(
        *(
            read_table(spark, data_dir, name)
            for name in (replies_table, "sector_replies")
        ),
        only_asked,
    )


def sync_daily(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-01",
    end: str = "2024-03-27",
) -> DataFrame:
    """Sync the A-shares listed by the service and return the resulting daily table."""
    lake = Lake.empty(spark)
    service = _build_recorded_service(spark, data_dir)
    sync.sync_daily(
        spark, service, lake.root, start, end, months_per_commit=_MONTHS_PER_COMMIT
    )
    return lake.table(DAILY_BARS).read().select(*SYNCED_COLUMNS, "year", "month")


def sync_daily_resume(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-01",
    ends: tuple[str, ...] = ("2024-02-07", "2024-03-27"),
) -> DataFrame:
    """Incrementally sync the symbol file's universe up to each date in ``ends`` and return the daily table.

    ``run_no`` identifies the run that loaded each bar, and ``watermark`` is the watermark after the last run.
    """
    lake = Lake.empty(spark)
    service = _build_recorded_service(spark, data_dir)
    symbol_file = inputs.symbol_file(spark, data_dir)
    for run_no, end in enumerate(ends, 1):
        sync.sync_daily(
            spark,
            service,
            lake.root,
            start,
            end,
            symbol_file=symbol_file,
            incremental=True,
            months_per_commit=_MONTHS_PER_COMMIT,
            load_id=str(run_no),
        )
    watermark = Watermark(spark, lake.location(DAILY_WATERMARK)).read()
    bars = (
        lake.table(DAILY_BARS)
        .read()
        .selectExpr(*SYNCED_COLUMNS, "int(load_id) AS run_no")
    )
    return bars.withColumn("watermark", F.lit(watermark))


def universe_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted symbols from the manually maintained symbol file."""
    return read_symbol_file(spark, inputs.symbol_file(spark, data_dir)).select(
        "symbol", "position", "line_count"
    )


UNIVERSE_FROM_FILE_SQL = f"""
SELECT symbol, row_number() OVER (ORDER BY symbol) AS position, count(*) AS line_count
FROM (SELECT {sql.trim_sql("line")} AS symbol FROM universe_lines)
WHERE symbol <> '' AND symbol NOT LIKE '#%'
GROUP BY symbol"""


def discover_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted A-shares in the service's market-wide sector, with when each was first and last seen."""
    universe = discover_symbols(read_table(spark, data_dir, "sector_replies"))
    return universe.select("symbol", "position", "first_seen", "last_seen")


def plan_sync_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly windows that each requested sync run still has to fetch."""
    return sync_planning.plan_windows(read_table(spark, data_dir, "sync_runs"))


def _parse_date_sql(column: str) -> str:
    trimmed = sql.trim_sql(column)
    return rf"""CASE WHEN regexp_full_match({trimmed}, '\d{{8}}|\d{{4}}-\d\d-\d\d') AND {trimmed} >= '1900'
                     THEN try_strptime(replace({trimmed}, '-', ''), '%Y%m%d')::DATE END"""


PLAN_SYNC_WINDOWS_SQL = f"""
WITH runs AS (
    SELECT run_id, {_parse_date_sql("start_date")} AS asked, {_parse_date_sql("end_date")} AS finish,
           incremental AND coalesce({sql.trim_sql("watermark_text")}, '') <> '' AS resumes,
           IF(resumes, {_parse_date_sql("watermark_text")}, NULL) AS mark,
           asked IS NULL OR finish IS NULL OR (resumes AND mark IS NULL)
               OR coalesce(chunk_size, 1) < 1 OR coalesce(fetch_concurrency, 1) < 1 AS invalid,
           greatest(asked, mark + 1) AS first_day
    FROM sync_runs),
months AS (
    SELECT *, unnest(generate_series(date_trunc('month', first_day), finish, INTERVAL 1 MONTH))::DATE AS month
    FROM runs WHERE NOT invalid AND first_day <= finish)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY month))::INT AS window_no, 'planned' AS status,
       greatest(month, first_day) AS window_start, least(last_day(month), finish) AS window_end
FROM months
UNION ALL
SELECT run_id, 0, IF(invalid, 'invalid', 'nothing_to_do'), NULL, NULL FROM runs WHERE invalid OR first_day > finish"""


def request_grid(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2020, 1, 1),
    end: date = date(2020, 3, 27),
    chunk_size: int = 20,
) -> DataFrame:
    """Return the requests that a sync of the symbol file would send, with dates and symbols as strings."""
    universe = read_symbol_file(spark, inputs.symbol_file(spark, data_dir))
    return _format_requests(
        sync_planning.plan_requests(universe, start, end, chunk_size)
    )


def _format_requests(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {name: day_key(name) for name in ("start_date", "end_date")}
    ).selectExpr(
        "start_date",
        "end_date",
        "batch_no",
        "array_join(stock_codes, ',') AS stock_codes",
        "size(stock_codes) AS symbol_count",
        "period",
        "adjust_type",
        "fill_data",
        "disable_download",
    )


REQUEST_GRID_SQL = f"""
WITH chunks AS (
    SELECT ((position - 1) // 20 + 1)::INT AS batch_no, string_agg(symbol, ',' ORDER BY symbol) AS stock_codes,
           count(*)::INT AS symbol_count
    FROM ({UNIVERSE_FROM_FILE_SQL}) GROUP BY ALL)
SELECT unnest(['20200101', '20200201', '20200301']) AS start_date,
       unnest(['20200131', '20200229', '20200327']) AS end_date,
       *, '1d' AS period, 'none' AS adjust_type, true AS fill_data, true AS disable_download
FROM chunks"""


def backfill_requests(
    spark: SparkSession, data_dir: str, chunk_size: int = 20
) -> DataFrame:
    """Return the requests to backfill listed stocks' missing daily bars, with dates and symbols as strings."""
    return _format_requests(
        sync_planning.plan_backfill(
            checking.missing_daily_ranges(spark, data_dir), chunk_size
        )
    )


BACKFILL_REQUESTS_SQL = f"""
WITH days AS (
    SELECT symbol, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY)) AS day
    FROM ({checking.MISSING_DAILY_RANGES_SQL})),
numbered AS (
    SELECT *, date_trunc('month', day) AS month,
           ((dense_rank() OVER (PARTITION BY month ORDER BY symbol) - 1) // 20 + 1)::INT AS batch_no
    FROM days)
SELECT strftime(min(day), '%Y%m%d') AS start_date, strftime(max(day), '%Y%m%d') AS end_date, batch_no,
       string_agg(DISTINCT symbol, ',' ORDER BY symbol) AS stock_codes, count(DISTINCT symbol)::INT AS symbol_count,
       '1d' AS period, 'none' AS adjust_type, true AS fill_data, true AS disable_download
FROM numbered GROUP BY month, batch_no"""


def backfill_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill listed stocks' daily feed gaps from recorded replies and return the outcome for each missing day."""
    lake = Lake.empty(spark)
    feed_merge.publish_feed(read_table(spark, data_dir, "daily_feed"), lake, DAILY_BARS)
    derived_tables.upsert_instruments(read_table(spark, data_dir, "instruments"), lake)
    service = _build_recorded_service(
        spark, data_dir, "backfill_replies", only_asked=True
    )
    outcomes = backfill.backfill_daily(spark, service, lake.root).days
    backfilled_bars = (
        lake.table(DAILY_BARS)
        .read()
        .filter("reply_id IS NOT NULL")
        .select(*BAR_KEY, "reply_id", *MEASURES)
    )
    return outcomes.join(backfilled_bars, list(BAR_KEY), "left")


def advance_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each incremental sync can advance its watermark, given the replies it received."""
    runs = read_table(spark, data_dir, "sync_runs")
    replies = read_table(spark, data_dir, "market_replies")
    return sync_planning.compute_watermark_progress(runs, replies)
