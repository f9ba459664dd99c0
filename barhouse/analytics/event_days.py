"""Trading activity per board on days with large index moves, queried in SQL from the lake's catalog tables."""

from pyspark.sql import DataFrame, SparkSession

from barhouse.functions.numbers import finite_sql
from barhouse.functions.sessions import session_minute_sql

# One event day per week keeps the broadcast small. Spark reuses it for dynamic partition pruning of the minute table.
_BOARD_MINUTES_SQL = f"""
WITH moves AS (
    SELECT time AS trade_date, close / pre_close - 1 AS index_move
    FROM IDENTIFIER(:database || '.index_daily_bars')
    WHERE symbol = :index AND {finite_sql("close")} > 0 AND {finite_sql("pre_close")} > 0),
event_days AS (
    SELECT min_by(trade_date, place) AS trade_date, min_by(index_move, place) AS index_move
    FROM (SELECT *, struct(-abs(index_move), trade_date) AS place FROM moves)
    GROUP BY trunc(trade_date, 'WEEK')),
bars AS (
    SELECT /*+ BROADCAST(event_days) */ symbol, time, index_move,
           {finite_sql("open")} AS open, {finite_sql("close")} AS close, {finite_sql("amount")} AS amount
    FROM IDENTIFIER(:database || '.minute_bars_1m') JOIN event_days USING (trade_date)
    WHERE {session_minute_sql("time")} IS NOT NULL)
SELECT coalesce(board, 'unknown') AS board, time, index_move, count(*) AS bar_count,
       count_if(close > open AND open > 0) AS rising, count_if(close < open AND close > 0) AS falling,
       sum(amount) AS amount
FROM bars LEFT JOIN IDENTIFIER(:database || '.instruments') USING (symbol)
GROUP BY ALL"""


def summarize_boards_on_event_days(
    spark: SparkSession, database: str, index_symbol: str
) -> DataFrame:
    """Aggregate total, rising and falling bar counts and turnover per board and session minute on event days.

    The event day of a Monday-to-Sunday week is the date with the largest absolute return of ``index_symbol``,
    taking the earliest on ties. ``database`` must be registered with ``lake.catalog.register_lake``. Only event-day
    partitions of the minute table are read. Symbols without a board in the security master fall under ``unknown``.
    """
    return spark.sql(_BOARD_MINUTES_SQL, {"database": database, "index": index_symbol})
