"""DuckDB SQL fragments shared by the plans' ``*_SQL`` statements."""

from barhouse.functions.bars import MEASURES

MEASURE_COLUMNS = ", ".join(MEASURES)


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


EXCHANGE = f"""nullif({trim_sql("split_part(symbol, '.', 2)")}, '')"""


def placeable(feed: str) -> str:
    """Build a subquery that selects the feed rows with a non-null time and exchange."""
    return f"(SELECT *, {EXCHANGE} AS exchange FROM {feed} WHERE time IS NOT NULL AND exchange IS NOT NULL)"


def latest_versions_sql(relation: str) -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY seq DESC) = 1)"


def finite(relation: str, *extra_columns: str) -> str:
    """Build a subquery that replaces non-finite values with null in the measures and ``extra_columns``."""
    replacements = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        for name in (*MEASURES, *extra_columns)
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {relation})"


DAILY = latest_versions_sql(placeable("daily_feed"))
MINUTES = latest_versions_sql(placeable("minute_feed"))
FINITE_DAILY = finite(DAILY, "pre_close", "adj_factor", "high_limit", "low_limit")
FINITE_MINUTES = finite(MINUTES)

UNPAUSED = f"(SELECT * FROM {FINITE_DAILY} WHERE is_paused IS DISTINCT FROM 1)"
ADJUSTED = f"(SELECT *, close * adj_factor AS adj_close FROM {UNPAUSED} WHERE close > 0 AND adj_factor > 0)"
RETURNS = f"(SELECT *, close / pre_close - 1 AS ret FROM {UNPAUSED} WHERE close > 0 AND pre_close > 0)"
TRADING_DAYS = f"(SELECT time, row_number() OVER (ORDER BY time) AS day_no FROM {DAILY} GROUP BY time)"

SESSION_MINUTES = """(
    SELECT n AS minute_no, TIME '09:30' + to_minutes(n + IF(n > 120, 90, 0)) AS clock FROM range(1, 241) AS r(n))"""
SESSION_BARS = f"""(
    SELECT *, time::DATE AS trade_date FROM {FINITE_MINUTES} JOIN {SESSION_MINUTES} ON time::TIME = clock)"""

BAR_AGGREGATES = """
    first(open ORDER BY time) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY time) FILTER (close IS NOT NULL) AS close, sum(volume) AS volume, sum(amount) AS amount"""

CURRENT_INSTRUMENTS = """(
    SELECT * FROM instruments WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC NULLS LAST, seq DESC) = 1)"""


def bucket_end_sql(minutes: int | str) -> str:
    return f"time_bucket(to_minutes({minutes}), time - INTERVAL 1 MICROSECOND) + to_minutes({minutes})"


def importable_files_sql(table: str, pattern: str) -> str:
    """Build a subquery for the latest version of each file whose path matches ``pattern``, ignoring case."""
    return f"""(
        SELECT *, floor(mtime_ms / 1000)::BIGINT AS mtime_secs FROM {table}
        WHERE regexp_full_match(path, '{pattern}', 'is')
        QUALIFY file_id = max(file_id) OVER (PARTITION BY path))"""


def infer_exchange_sql(digits: str) -> str:
    """Build an expression that infers the exchange from the A-share code prefix of ``digits``."""
    return rf"""CASE WHEN regexp_matches({digits}, '^(60[0135]|68[89])') THEN 'SH'
                     WHEN regexp_matches({digits}, '^(00[0-3]|30[01])') THEN 'SZ'
                     WHEN regexp_matches({digits}, '^(4[34]0|8[37]\d|88[0-8]|920)') THEN 'BJ' END"""
