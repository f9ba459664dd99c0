"""Plans for the security master, stock universes and sectors."""

from pyspark.sql import DataFrame, SparkSession

from barhouse.analytics import sectors, securities
from barhouse.functions.bars import MEASURES
from barhouse.functions.symbols import is_a_share
from barhouse.jobs import derived_tables
from barhouse.lake.layouts import INSTRUMENTS
from barhouse.lake.table import Lake
from barhouse.plans import inputs
from barhouse.plans import sql_fragments as sql
from barhouse.sources.sectors import read_sector_codes, read_sector_snapshots
from barhouse.sources.tables import read_table

_TRACKED_COLUMNS_SQL = ", ".join(securities.TRACKED_COLUMNS)
_IS_LISTED_SQL = "(list_date IS NULL OR time >= list_date) AND (delist_date IS NULL OR time < delist_date)"


def upsert_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the instrument records in two batches, ordered by ``seq``, and return the security master."""
    lake = Lake.empty(spark)
    for batch in inputs.in_two_loads(read_table(spark, data_dir, "instruments"), "seq"):
        derived_tables.upsert_instruments(batch, lake)
    return lake.table(INSTRUMENTS).read().drop("market")


UPSERT_INSTRUMENTS_SQL = f"""
SELECT symbol, coalesce(exchange, {sql.EXCHANGE}) AS exchange, name, list_date, delist_date, asset_type, board,
       is_active, updated_at, seq
FROM {sql.CURRENT_INSTRUMENTS}"""


def instrument_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each security's name, board and listing status."""
    return securities.build_scd2_history(read_table(spark, data_dir, "instruments"))


INSTRUMENT_HISTORY_SQL = f"""
WITH updates AS (
    SELECT *, struct_pack({_TRACKED_COLUMNS_SQL}) AS state FROM instruments WHERE symbol IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY symbol, updated_at)),
changes AS (
    SELECT * FROM updates QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY symbol ORDER BY updated_at))
SELECT symbol, (row_number() OVER history)::INT AS version_no, updated_at AS valid_from,
       lead(updated_at) OVER history AS valid_to, {_TRACKED_COLUMNS_SQL}
FROM changes WINDOW history AS (PARTITION BY symbol ORDER BY updated_at)"""


def filter_by_instruments(
    spark: SparkSession, data_dir: str, boards: tuple[str, ...] = ("main", "growth")
) -> DataFrame:
    """Filter daily bars to stocks on the given boards, within each stock's listing period."""
    security_master = securities.get_latest_records(
        read_table(spark, data_dir, "instruments")
    )
    bars = securities.filter_bars_to_universe(
        inputs.read_daily_series(spark, data_dir), security_master, boards=boards
    )
    return bars.select("symbol", "time", "exchange", "name", "board", *MEASURES)


FILTER_BY_INSTRUMENTS_SQL = f"""
SELECT symbol, time, coalesce(record.exchange, bar.exchange) AS exchange, name, board, {sql.MEASURE_COLUMNS}
FROM {sql.DAILY} AS bar JOIN {sql.CURRENT_INSTRUMENTS} AS record USING (symbol)
WHERE asset_type = 'stock' AND board IN ('main', 'growth') AND {_IS_LISTED_SQL}"""


def filter_a_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter daily bars to A-shares by symbol alone, for use when no security master is available."""
    return (
        inputs.daily_bars(spark, data_dir)
        .filter(is_a_share("symbol"))
        .select("symbol", "exchange", "time", *MEASURES)
    )


FILTER_A_SHARES_SQL = rf"""
SELECT symbol, exchange, time, {sql.MEASURE_COLUMNS}
FROM (SELECT *, string_split(symbol, '.') AS pieces,
             regexp_replace(array_to_string(pieces[:-2], ''), '\D', '', 'g') AS digits
      FROM {sql.DAILY})
WHERE length(digits) >= 6 AND upper({sql.trim_sql("pieces[-1]")}) = {sql.infer_exchange_sql("digits")}"""


def stock_pool_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each trading day's point-in-time universe of active stocks from the security master."""
    bars = inputs.daily_bars(spark, data_dir)
    return securities.build_daily_universe(
        bars,
        read_table(spark, data_dir, "instruments"),
        inputs.read_trading_calendar(spark, data_dir),
    )


STOCK_POOL_BY_DAY_SQL = f"""
WITH in_force AS (
    SELECT * FROM {sql.TRADING_DAYS} JOIN instruments ON updated_at < time WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY time, symbol ORDER BY updated_at DESC, seq DESC) = 1)
SELECT time AS trade_date, symbol, name, board, bar.seq IS NOT NULL AS tradable
FROM in_force LEFT JOIN {sql.UNPAUSED} AS bar USING (symbol, time)
WHERE asset_type = 'stock' AND is_active AND {_IS_LISTED_SQL}"""


def sector_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's member codes per fetch date, with an A-share flag."""
    return read_sector_codes(read_table(spark, data_dir, "sector_replies")).withColumn(
        "is_a_share", is_a_share("code")
    )


def sector_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the codes added to or removed from each sector between snapshots."""
    return sectors.find_membership_changes(
        read_sector_snapshots(read_table(spark, data_dir, "sector_replies"))
    )


def sector_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's daily return using its membership as of that day."""
    bars = inputs.daily_bars(spark, data_dir)
    snapshots = read_sector_snapshots(read_table(spark, data_dir, "sector_replies"))
    return sectors.compute_sector_returns(
        bars, snapshots, inputs.read_trading_calendar(spark, data_dir)
    )
