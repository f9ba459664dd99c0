"""Date and time expressions. Timestamps are timezone-naive and in exchange-local time."""

from datetime import timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from barhouse.functions.text import quoted, trim_sql

EXCHANGE_ZONE = timezone(timedelta(hours=8))
MICROS_PER_MINUTE = 60_000_000

EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01'"
_LOCAL_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 08:00:00'"

# Reject years before 1900 so that Unix seconds such as 1704122400 are not parsed as a date.
_YEAR_PATTERN = r"(?:19|[2-9]\d)\d\d"
_TIME_OF_DAY_PATTERN = r"[ T]\d\d:\d\d:\d\d"
_FILE_DATE_PATTERN = rf"^{_YEAR_PATTERN}([-/])\d\d\1\d\d"
_USER_DATE_PATTERN = rf"^{_YEAR_PATTERN}(-?)\d\d\1\d\d"
_DASHED_TIMESTAMP_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d{_TIME_OF_DAY_PATTERN}\z"
_COMPACT_TIMESTAMP_PATTERN = rf"^({_YEAR_PATTERN})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"
_UNIX_MILLIS_PATTERN = r"^\d{13}\z"


def _parse_file_time(cell: str, pattern: str, data_type: str) -> Column:
    text = f"nullif(regexp_extract({cell}, {quoted(pattern)}, 0), '')"
    return F.expr(f"try_cast(replace({text}, '/', '-') AS {data_type})")


def file_date(cell: str) -> Column:
    """Parse the leading ``YYYY-MM-DD`` or ``YYYY/MM/DD`` date of a CSV cell."""
    return _parse_file_time(cell, _FILE_DATE_PATTERN, "DATE")


def file_timestamp(cell: str) -> Column:
    """Parse the leading date and ``HH:MM:SS`` time of a CSV cell. Fractional seconds are ignored."""
    return _parse_file_time(
        cell, _FILE_DATE_PATTERN + _TIME_OF_DAY_PATTERN, "TIMESTAMP_NTZ"
    )


def _leading_date_sql(text: str) -> str:
    digits = f"left(replace({text}, '-', ''), 8)"
    return f"try_cast(overlay(overlay({digits}, '-', 7, 0), '-', 5, 0) AS DATE)"


def _unix_millis_sql(millis: str) -> str:
    return f"timestampadd(MILLISECOND, bigint({millis}), {_LOCAL_EPOCH_SQL})"


def parse_user_date(column: str) -> Column:
    """Parse a user-supplied date strictly as ``YYYY-MM-DD`` or ``YYYYMMDD``, ignoring surrounding whitespace."""
    text = trim_sql(column)
    pattern = _USER_DATE_PATTERN + r"\z"
    return F.expr(
        f"CASE WHEN {text} RLIKE {quoted(pattern)} THEN {_leading_date_sql(text)} END"
    )


def payload_date(raw_time: str) -> Column:
    """Parse a payload date from Unix milliseconds or a string starting with ``YYYY-MM-DD`` or ``YYYYMMDD``."""
    text = trim_sql(raw_time)
    return F.expr(
        f"""CASE WHEN {text} RLIKE {quoted(_UNIX_MILLIS_PATTERN)} THEN date({_unix_millis_sql(text)})
                 WHEN {text} RLIKE {quoted(_USER_DATE_PATTERN)} THEN {_leading_date_sql(text)} END"""
    )


def payload_timestamp(raw_time: str) -> Column:
    """Parse a payload timestamp from Unix milliseconds, ``YYYY-MM-DD HH:MM:SS`` or ``YYYYMMDDHHMMSS``."""
    text = trim_sql(raw_time)
    compact_pattern = quoted(_COMPACT_TIMESTAMP_PATTERN)
    return F.expr(
        f"""CASE WHEN {text} RLIKE {quoted(_DASHED_TIMESTAMP_PATTERN)} THEN try_cast({text} AS TIMESTAMP_NTZ)
                 WHEN {text} RLIKE {quoted(_UNIX_MILLIS_PATTERN)} THEN {_unix_millis_sql(text)}
                 WHEN {text} RLIKE {compact_pattern}
                 THEN try_cast(regexp_replace({text}, {compact_pattern}, '$1-$2-$3 $4:$5:$6') AS TIMESTAMP_NTZ) END"""
    )


def year_key(time: str) -> Column:
    """Format the year as ``yyyy``."""
    return F.expr(f"lpad(string(year({time})), 4, '0')")


def month_key(time: str) -> Column:
    """Format the month as ``MM``."""
    return F.expr(f"lpad(string(month({time})), 2, '0')")


def _format_time_key(time: str, *fields: str) -> Column:
    # Avoid date_format, which converts through the session time zone and shifts times that fall in a DST gap.
    key_sql = f"bigint(year({time}))"
    for field in fields:
        key_sql = f"({key_sql} * 100 + {field}({time}))"
    return F.expr(f"lpad(string({key_sql}), {4 + 2 * len(fields)}, '0')")


def day_key(time: str) -> Column:
    """Format the date as ``yyyyMMdd``."""
    return _format_time_key(time, "month", "day")


def hour_key(time: str) -> Column:
    """Format the timestamp as ``yyyyMMddHH``."""
    return _format_time_key(time, "month", "day", "hour")


def minute_key(time: str) -> Column:
    """Format the timestamp as ``yyyyMMddHHmm``, e.g. ``202403011031``."""
    return _format_time_key(time, "month", "day", "hour", "minute")


def _micros_between_sql(start: str, end: str) -> str:
    return f"(({end} - {start}) DIV INTERVAL '0.000001' SECOND)"


def micros_of_day_sql(time: str) -> str:
    """Return a SQL fragment for a timestamp's microseconds since midnight."""
    return (
        f"pmod({_micros_between_sql(EPOCH_SQL, time)}, {24 * 60 * MICROS_PER_MINUTE})"
    )


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.expr(_micros_between_sql(start, end))


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including fractional seconds."""
    return F.expr(f"{_micros_between_sql(start, end)} / 1e6")


def bucket_end(time: str, minutes: int) -> Column:
    """Round the timestamp up to a multiple of ``minutes`` since midnight. Exact multiples are unchanged."""
    offset_micros = f"pmod(-{micros_of_day_sql(time)}, {minutes * MICROS_PER_MINUTE})"
    return F.expr(f"timestampadd(MICROSECOND, {offset_micros}, {time})")


def month_windows(start: str, end: str) -> Column:
    """Split an inclusive date range at month boundaries into an array of ``(window_start, window_end)``.

    Returns null if ``start`` is after ``end``.
    """
    return F.expr(
        f"""CASE WHEN {start} <= {end} THEN transform(
                sequence(trunc({start}, 'MONTH'), {end}, INTERVAL '1' MONTH),
                first_day -> struct(greatest(first_day, {start}) AS window_start,
                                    least(last_day(first_day), {end}) AS window_end)) END"""
    )
