"""Pipelines for price adjustment, bar resampling and intraday metrics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from barhouse.analytics import adjustment, intraday, quotes, resampling
from barhouse.functions.bars import BAR_KEY, MEASURES, PRICES
from barhouse.jobs import derived_tables
from barhouse.lake.layouts import ADJUSTMENT_FACTORS
from barhouse.lake.table import Lake
from barhouse.plans import inputs
from barhouse.plans import sql_fragments as sql
from barhouse.sources.tables import read_table
from barhouse.sources.ticks import current_ticks

_FORWARD_SQL = ", ".join(
    f"{price} * factor / latest AS fwd_{price}" for price in PRICES
)
_FACTORS_SQL = f"""(
    SELECT symbol, time AS factor_date, adj_factor AS factor,
           arg_max(adj_factor, time) OVER (PARTITION BY symbol) AS latest
    FROM {sql.FINITE_DAILY} WHERE adj_factor > 0)"""


def adjust_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backward- and forward-adjusted daily prices."""
    return adjustment.adjust_daily_bars(inputs.read_daily_series(spark, data_dir))


ADJUST_DAILY_PRICES_SQL = f"""
SELECT bar.symbol, time, close, factor, {", ".join(f"{price} * factor AS back_{price}" for price in PRICES)},
       {_FORWARD_SQL}
FROM {sql.FINITE_DAILY} AS bar
ASOF LEFT JOIN {_FACTORS_SQL} AS known ON bar.symbol = known.symbol AND time >= factor_date"""


def adjust_minute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust minute prices using the daily adjustment factor as of each bar's date."""
    return adjustment.adjust_minute_bars(
        inputs.minute_bars(spark, data_dir), inputs.read_daily_series(spark, data_dir)
    )


ADJUST_MINUTE_PRICES_SQL = f"""
SELECT bar.symbol, time, factor_date, factor, close * factor AS back_close, {_FORWARD_SQL}
FROM {sql.FINITE_MINUTES} AS bar
ASOF LEFT JOIN {_FACTORS_SQL} AS known ON bar.symbol = known.symbol AND time::DATE >= factor_date"""


def derive_adjustment_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of ex-rights events inferred from prices, checked against the vendor's factors."""
    bars = inputs.read_daily_series(spark, data_dir)
    table = Lake.empty(spark).table(ADJUSTMENT_FACTORS)
    table.overwrite(
        adjustment.find_ex_rights_events(
            bars, inputs.read_trading_calendar(spark, data_dir)
        )
    )
    return table.read().drop("exchange")


DERIVE_ADJUSTMENT_FACTORS_SQL = f"""
WITH bars AS (SELECT * FROM {sql.FINITE_DAILY} JOIN {sql.TRADING_DAYS} USING (time)),
events AS (
    SELECT bar.symbol, bar.time AS ex_date, prior.close / bar.pre_close AS ratio,
           IF(bar.adj_factor > 0 AND prior.adj_factor > 0, bar.adj_factor / prior.adj_factor, NULL) AS vendor_ratio
    FROM bars AS bar JOIN bars AS prior ON prior.symbol = bar.symbol AND prior.day_no = bar.day_no - 1
    WHERE bar.pre_close > 0 AND prior.close > 0 AND abs(prior.close - bar.pre_close) > 0.005)
SELECT symbol, ex_date, ratio, product(ratio) OVER (PARTITION BY symbol ORDER BY ex_date) AS cumulative_factor,
       vendor_ratio, abs(vendor_ratio / ratio - 1) <= 0.001 AS agrees
FROM events"""


def resample_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample one-minute bars into the five- and fifteen-minute tables and return their union."""
    tables = derived_tables.write_resampled_minutes(
        inputs.read_minute_series(spark, data_dir), Lake.empty(spark)
    )
    columns = ("symbol", "exchange", "time", *MEASURES, "bar_count")
    resampled_dfs = (
        table.read().selectExpr(f"{minutes} AS minutes", *columns)
        for minutes, table in tables.items()
    )
    return reduce(DataFrame.union, resampled_dfs)


RESAMPLE_MINUTE_BARS_SQL = f"""
SELECT minutes, symbol, exchange, bucket AS time, {sql.BAR_AGGREGATES}, count(*) AS bar_count
FROM (SELECT *, {sql.bucket_end_sql("minutes")} AS bucket
      FROM (SELECT *, unnest([5, 15]) AS minutes FROM {sql.FINITE_MINUTES}))
GROUP BY minutes, symbol, exchange, bucket"""


def rollup_minute_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the minute bars within trading sessions into daily bars."""
    return resampling.rollup_to_days(inputs.read_minute_series(spark, data_dir))


ROLLUP_MINUTE_TO_DAILY_SQL = f"""
SELECT symbol, trade_date, {sql.BAR_AGGREGATES}, IF(sum(volume) > 0, sum(amount) / sum(volume), NULL) AS vwap,
       first(time ORDER BY high DESC, time) FILTER (high IS NOT NULL) AS high_time,
       first(time ORDER BY low, time) FILTER (low IS NOT NULL) AS low_time, count(*) AS bar_count
FROM {sql.SESSION_BARS} GROUP BY symbol, trade_date"""


def resample_weekly_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars into the weekly and monthly tables and return their union."""
    bars = inputs.read_daily_series(spark, data_dir).select(
        *BAR_KEY, *MEASURES, "is_paused"
    )
    tables = derived_tables.write_period_bars(bars, Lake.empty(spark))
    period_dfs = (
        table.read().selectExpr(f"'{name}' AS period", "* EXCEPT (year)")
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, period_dfs)


RESAMPLE_WEEKLY_MONTHLY_SQL = f"""
SELECT period, symbol, date_trunc(period, time)::DATE AS period_start, min(time) AS first_date,
       max(time) AS last_date, {sql.BAR_AGGREGATES}, count(*) AS bar_count
FROM (SELECT *, unnest(['week', 'month']) AS period FROM {sql.UNPAUSED}) GROUP BY ALL"""


def minute_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute's volume-weighted average price (VWAP) and the day's cumulative VWAP."""
    bars = intraday.with_vwap(inputs.read_minute_series(spark, data_dir))
    return bars.select(
        "symbol", "time", "vwap", "day_volume", "day_vwap", "trade_count"
    )


MINUTE_VWAP_SQL = f"""
SELECT symbol, time, IF(traded, amount / volume, NULL) AS vwap,
       coalesce(sum(volume) FILTER (traded) OVER so_far, 0) AS day_volume,
       sum(amount) FILTER (traded) OVER so_far / sum(volume) FILTER (traded) OVER so_far AS day_vwap, trade_count
FROM (SELECT *, volume > 0 AND amount IS NOT NULL AS traded FROM {sql.FINITE_MINUTES})
WINDOW so_far AS (PARTITION BY symbol, time::DATE ORDER BY time)"""


def fill_minute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full 240-minute grid per symbol and traded day, forward-filling gaps with the previous close."""
    return intraday.fill_gaps(inputs.read_minute_series(spark, data_dir))


FILL_MINUTE_GAPS_SQL = f"""
WITH usable AS (SELECT * FROM {sql.SESSION_BARS} WHERE close > 0),
grid AS (
    SELECT symbol, trade_date + unnest((SELECT list(clock) FROM {sql.SESSION_MINUTES})) AS time
    FROM (SELECT DISTINCT symbol, trade_date FROM usable)),
slots AS (
    SELECT *, close IS NULL AS filled,
           last_value(close IGNORE NULLS) OVER (PARTITION BY symbol, time::DATE ORDER BY time) AS carried
    FROM grid LEFT JOIN usable USING (symbol, time))
SELECT symbol, time, {", ".join(f"IF(filled, carried, {price}) AS {price}" for price in PRICES)},
       IF(filled, 0, volume) AS volume, IF(filled, 0, amount) AS amount, filled
FROM slots"""


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session minute's average share of daily volume, per exchange."""
    return intraday.compute_volume_profile(inputs.read_minute_series(spark, data_dir))


INTRADAY_VOLUME_PROFILE_SQL = f"""
WITH shares AS (
    SELECT exchange, clock, volume / sum(volume) OVER whole_day AS share FROM {sql.SESSION_BARS} WHERE volume >= 0
    WINDOW whole_day AS (PARTITION BY symbol, trade_date)
    QUALIFY count(*) OVER whole_day = 240 AND sum(volume) OVER whole_day > 0)
SELECT exchange, left(clock::VARCHAR, 5) AS minute_of_day, count(*) AS symbol_days, avg(share) AS mean_share,
       sum(avg(share)) OVER (PARTITION BY exchange ORDER BY clock) AS cumulative_share
FROM shares GROUP BY exchange, clock"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from its minute log returns."""
    return intraday.compute_realized_volatility(
        inputs.read_minute_series(spark, data_dir)
    )


REALIZED_VOLATILITY_SQL = f"""
SELECT symbol, trade_date, count(*) AS return_count, sqrt(sum(move ** 2)) AS volatility,
       sqrt(sum(least(move, 0) ** 2)) AS downside_volatility, max(abs(move)) AS largest_move
FROM (SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY time)) AS move
      FROM {sql.SESSION_BARS} WHERE close > 0)
WHERE move IS NOT NULL GROUP BY ALL"""


def ticks_to_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quote snapshots into one-minute bars."""
    return quotes.aggregate_ticks_to_minute_bars(
        current_ticks(read_table(spark, data_dir, "tick_replies"), quotes.TRADE_FIELDS)
    )


def order_book_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order book spread, depth and imbalance per symbol and day."""
    return quotes.compute_book_liquidity(
        current_ticks(read_table(spark, data_dir, "tick_replies"), quotes.BOOK_FIELDS)
    )


def quotes_at_bar_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each minute bar to the best bid and ask as of its close."""
    ticks = current_ticks(
        read_table(spark, data_dir, "tick_replies"), quotes.QUOTE_FIELDS
    )
    return quotes.join_quotes_asof(inputs.minute_bars(spark, data_dir), ticks)
