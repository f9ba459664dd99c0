"""Plans that compute returns, indicators, market statistics and models from daily and minute bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barhouse.analytics import (
    backtest,
    correlation,
    forecasting,
    indicators,
    market,
    market_factor,
    returns,
    volume_clusters,
)
from barhouse.plans import inputs
from barhouse.plans import sql_fragments as sql
from barhouse.sources.deliveries import INDEX_FILES
from barhouse.sources.records import get_latest_records, read_records
from barhouse.sources.tables import read_table

_HISTORY_SQL = "WINDOW history AS (PARTITION BY symbol ORDER BY time)"


def adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative returns, adjusted for dividends, splits and suspensions."""
    return returns.compute_adjusted_returns(inputs.read_daily_series(spark, data_dir))


ADJUSTED_RETURNS_SQL = f"""
SELECT symbol, time, lag(time) OVER history AS previous_time, adj_close,
       adj_close / lag(adj_close) OVER history - 1 AS simple_return,
       ln(adj_close / lag(adj_close) OVER history) AS log_return,
       adj_close / first_value(adj_close) OVER history AS growth
FROM {sql.ADJUSTED} {_HISTORY_SQL}"""


def rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, rolling standard deviation and price channels from adjusted closes."""
    return indicators.compute_rolling_indicators(
        inputs.read_daily_series(spark, data_dir)
    )


ROLLING_INDICATORS_SQL = f"""
WITH windows AS (
    SELECT symbol, time, adj_close, row_number() OVER history AS n,
           list(adj_close) OVER (history ROWS 59 PRECEDING) AS closes,
           list(volume) OVER (history ROWS 4 PRECEDING) AS volumes
    FROM {sql.ADJUSTED} {_HISTORY_SQL})
SELECT symbol, time, adj_close,
       IF(n >= 5, list_avg(closes[-5:]), NULL) AS ma_5, IF(n >= 20, list_avg(closes[-20:]), NULL) AS ma_20,
       IF(n >= 60, list_avg(closes), NULL) AS ma_60, IF(n >= 20, list_stddev_samp(closes[-20:]), NULL) AS std_20,
       IF(n >= 20, list_max(closes[-20:]), NULL) AS high_20, IF(n >= 20, list_min(closes[-20:]), NULL) AS low_20,
       IF(n >= 5, list_avg(volumes), NULL) AS volume_ma_5
FROM windows"""


def macd_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and MACD over each symbol's full adjusted price history."""
    return indicators.macd(inputs.read_daily_series(spark, data_dir))


MACD_INDICATOR_SQL = f"""
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT symbol, time, adj_close, row_number() OVER history AS n FROM {sql.ADJUSTED} {_HISTORY_SQL}),
steps AS (
    SELECT symbol, time, n, adj_close AS ema_12, adj_close AS ema_26, 0::DOUBLE AS signal FROM bars WHERE n = 1
    UNION ALL
    SELECT bars.symbol, bars.time, bars.n, ema_12 + 2 / 13 * (adj_close - ema_12) AS fast,
           ema_26 + 2 / 27 * (adj_close - ema_26) AS slow, signal + 2 / 10 * (fast - slow - signal)
    FROM steps JOIN bars ON bars.symbol = steps.symbol AND bars.n = steps.n + 1)
SELECT symbol, time, ema_12, ema_26, ema_12 - ema_26 AS macd, signal, macd - signal AS histogram FROM steps"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum drawdown with its peak, trough and recovery dates."""
    return returns.max_drawdown(inputs.read_daily_series(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH falls AS (
    SELECT symbol, time, adj_close, max(adj_close) OVER history AS peak, 1 - adj_close / peak AS depth
    FROM {sql.ADJUSTED} {_HISTORY_SQL}),
worst AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY depth DESC, time) = 1)
SELECT symbol, worst.depth AS max_drawdown,
       min(falls.time) FILTER (worst.depth > 0 AND falls.adj_close = worst.peak) AS peak_date,
       IF(worst.depth > 0, worst.time, NULL) AS trough_date,
       min(falls.time) FILTER (worst.depth > 0 AND falls.adj_close >= worst.peak AND falls.time > worst.time)
           AS recovery_date
FROM worst JOIN falls USING (symbol) GROUP BY ALL"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers, losers and symbols by traded amount."""
    return market.find_top_movers(inputs.daily_bars(spark, data_dir))


TOP_MOVERS_SQL = f"""
SELECT time, ranking,
       (row_number() OVER (PARTITION BY time, ranking ORDER BY abs(value) DESC, symbol))::INT AS position,
       symbol, value
FROM (SELECT time, symbol, IF(ret > 0, 'gainers', 'losers') AS ranking, ret AS value FROM {sql.RETURNS} WHERE ret <> 0
      UNION ALL SELECT time, symbol, 'traded', amount FROM {sql.FINITE_DAILY} WHERE amount > 0)
QUALIFY position <= 10"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate advancers, decliners, limit moves, traded amount and median return by exchange and day."""
    return market.compute_market_breadth(inputs.daily_bars(spark, data_dir))


MARKET_BREADTH_SQL = f"""
SELECT *, (sum(advancers - decliners) OVER (PARTITION BY exchange ORDER BY time))::BIGINT AS advance_decline_line
FROM (SELECT time, exchange, count(*) FILTER (close > pre_close) AS advancers,
             count(*) FILTER (close < pre_close) AS decliners, count(*) FILTER (close = pre_close) AS unchanged,
             count(*) FILTER (abs(close - high_limit) <= 0.005) AS limit_up,
             count(*) FILTER (abs(close - low_limit) <= 0.005) AS limit_down,
             coalesce(sum(amount), 0) AS amount, median(ret) AS median_return
      FROM {sql.RETURNS} GROUP BY time, exchange)"""


def limit_up_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive sessions in which a stock closed at its upper price limit."""
    return market.find_limit_up_streaks(inputs.read_daily_series(spark, data_dir))


LIMIT_UP_STREAKS_SQL = f"""
WITH sessions AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time DESC) AS age FROM {sql.UNPAUSED}),
at_limit AS (
    SELECT *, age + row_number() OVER history AS run FROM sessions
    WHERE high_limit > 0 AND abs(close - high_limit) <= 0.005 {_HISTORY_SQL})
SELECT symbol, min(time) AS start_date, max(time) AS end_date, count(*) AS days, sum(amount) AS amount,
       min(age) = 1 AS ongoing
FROM at_limit GROUP BY symbol, run HAVING count(*) >= 2"""


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean monthly returns per quintile, ranking stocks by the previous month's return."""
    return market.compute_momentum_quintiles(inputs.read_daily_series(spark, data_dir))


MOMENTUM_QUINTILES_SQL = f"""
WITH prices AS (
    SELECT symbol, date_trunc('month', time)::DATE AS month_start, arg_max(adj_close, time) AS price
    FROM {sql.ADJUSTED} GROUP BY ALL),
monthly AS (
    SELECT a.symbol, a.month_start, a.price / b.price - 1 AS ret
    FROM prices AS a JOIN prices AS b ON a.symbol = b.symbol AND a.month_start = b.month_start + INTERVAL 1 MONTH),
ranked AS (
    SELECT a.month_start, a.ret, b.ret AS past, count(*) OVER (PARTITION BY a.month_start) AS n,
           row_number() OVER (PARTITION BY a.month_start ORDER BY b.ret, a.symbol) AS r
    FROM monthly AS a JOIN monthly AS b ON a.symbol = b.symbol AND a.month_start = b.month_start + INTERVAL 1 MONTH)
SELECT month_start, (5 * (r - 1) // n + 1)::INT AS quintile, count(*) AS symbol_count,
       avg(past) AS mean_past_return, avg(ret) AS mean_return
FROM ranked GROUP BY ALL"""


def beta_to_index(
    spark: SparkSession, data_dir: str, index_symbol: str = "000777.SH"
) -> DataFrame:
    """Compute each stock's beta, alpha and correlation against a benchmark from the vendor index files."""
    index_bars = get_latest_records(
        read_records(
            inputs.read_importable_files(spark, data_dir, INDEX_FILES), INDEX_FILES
        )
    )
    return returns.compute_index_beta(
        inputs.read_daily_series(spark, data_dir), index_bars, index_symbol
    )


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's five most correlated peers among the stocks that share a sector with it."""
    sector_members = correlation.get_peer_sectors(
        read_table(spark, data_dir, "sector_replies")
    )
    return correlation.find_correlated_peers(
        inputs.read_daily_series(spark, data_dir), sector_members
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of stocks connected by strongly correlated returns within shared sectors."""
    sector_members = correlation.get_peer_sectors(
        read_table(spark, data_dir, "sector_replies")
    )
    return correlation.find_comovement_groups(
        inputs.read_daily_series(spark, data_dir), sector_members
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's loading on the dominant common factor of daily returns."""
    return market_factor.compute_factor_loadings(
        inputs.read_daily_series(spark, data_dir)
    )


def backtest_trend_portfolio(
    spark: SparkSession,
    data_dir: str,
    short_bars: int = 5,
    long_bars: int = 20,
    cost: float = 0.001,
) -> DataFrame:
    """Backtest a moving-average strategy on every symbol and return daily orders, holdings and equity."""
    accounts = backtest.backtest_trend_strategy(
        inputs.read_daily_series(spark, data_dir), short_bars, long_bars, cost
    )
    return backtest.compute_daily_portfolio(
        accounts, inputs.read_trading_calendar(spark, data_dir)
    )


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, split_date: date = date(2023, 12, 1)
) -> DataFrame:
    """Forecast daily log volume from ``split_date`` onward, using a model trained on earlier dates."""
    return forecasting.forecast_volume(
        inputs.read_daily_series(spark, data_dir), split_date
    )


def cluster_volume_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each symbol's trading day to one of four intraday volume profile clusters."""
    return volume_clusters.cluster_volume_shares(
        volume_clusters.compute_volume_shares(
            inputs.read_minute_series(spark, data_dir)
        )
    )
