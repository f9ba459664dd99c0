"""Expressions for the trading sessions, 09:30 to 11:30 and 13:00 to 15:00. Minute bars are labelled by end time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barhouse.functions.times import MICROS_PER_MINUTE, micros_of_day_sql

SESSION_MINUTES = 240

# Session open times in minutes after midnight, and the length of each session.
_MORNING = 9 * 60 + 30
_AFTERNOON = 13 * 60
_LENGTH = 120


def session_minute_sql(time: str) -> str:
    """Return ``session_minute`` as a SQL fragment for use in larger statements."""
    minute = f"({micros_of_day_sql(time)} / {MICROS_PER_MINUTE})"
    return f"""CASE WHEN {minute} % 1 > 0 THEN NULL
                    WHEN {minute} BETWEEN {_MORNING + 1} AND {_MORNING + _LENGTH} THEN int({minute}) - {_MORNING}
                    WHEN {minute} BETWEEN {_AFTERNOON + 1} AND {_AFTERNOON + _LENGTH}
                    THEN int({minute}) - {_AFTERNOON - _LENGTH} END"""


def session_minute(time: str) -> Column:
    """Return the session minute, from 1 (09:31:00) to 240 (15:00:00); null if off-session or not a whole minute."""
    return F.expr(session_minute_sql(time))


def _clock_time_sql(day: str, minutes: str | int) -> str:
    return f"timestampadd(MINUTE, {minutes}, CAST({day} AS TIMESTAMP_NTZ))"


def session_minute_time(trade_date: str, minute_no: str) -> Column:
    """Convert a trade date and session minute to a timestamp. Inverse of ``session_minute``."""
    minute_of_day = f"{minute_no} + IF({minute_no} <= {_LENGTH}, {_MORNING}, {_AFTERNOON - _LENGTH})"
    return F.expr(_clock_time_sql(trade_date, minute_of_day))


def session_open_time(time: str) -> Column:
    """Return the open time of the session containing the timestamp (bounds inclusive), or null if off-session."""
    day = f"date({time})"
    when_clauses = " ".join(
        f"""WHEN {time} BETWEEN {_clock_time_sql(day, open_minute)} AND {_clock_time_sql(day, open_minute + _LENGTH)}
            THEN {_clock_time_sql(day, open_minute)}"""
        for open_minute in (_MORNING, _AFTERNOON)
    )
    return F.expr(f"CASE {when_clauses} END")
