"""Test the column expressions against hand-computed expected values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from barhouse.functions import numbers, sessions, symbols, text, times
from tests.support.build import make_df
from tests.support.compare import assert_same_rows, records


@pytest.fixture
def check(spark):
    def check_cases(function, cases: dict, input_type: str = "string") -> None:
        df = make_df(spark, f"x {input_type}", [(value,) for value in cases]).select(
            "x", function("x").alias("y")
        )
        assert_same_rows(
            records(df),
            [{"x": value, "y": expected} for value, expected in cases.items()],
        )

    return check_cases


def at(clock: str) -> datetime:
    """Return the given time on the day DST starts in the test session time zone (02:00 skips to 03:00)."""
    return datetime.fromisoformat(f"2024-03-10 {clock}")


def test_parse_number(check):
    valid = {
        "1e3": 1000.0,
        ".5": 0.5,
        "5.": 5.0,
        "-1.5E-2": -0.015,
        "INF": math.inf,
        "-infinity": -math.inf,
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            "--",
            "1,250",
            "1_000",
            "1.5d",
            "0x1p3",
            " 1.5",
            "1.5\n",
            ".",
            "١",
            "+-1",
        ]
    )
    check(numbers.parse_number, valid | invalid | {"-nan": math.nan, "NaN": math.nan})


def test_trim_strips_only_unicode_whitespace(check):
    check(
        text.trimmed,
        {"\t a b\u3000\r\n": "a b", "\xa0\x85": "", "\x1fa\u200b": "\x1fa\u200b"},
    )


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash", "${spark.master}", "沪深😀", "a\nb", "100%_", ""]
)
def test_quoted_sql_literal_round_trips(spark, value):
    assert spark.range(1).select(F.expr(text.quoted(value))).first()[0] == value


def test_source_ids(check):
    cases = {
        "2024/01/a b.zip": "2024_01_a_b.zip",
        "_a__b_.zip": "a_b_.zip",
        "2024年/1月.zip": "2024_1_.zip",
    }
    check(text.source_id, cases | {"主板.zip": ".zip"})


def test_unique_source_ids_are_short_and_distinct(spark):
    paths_df = make_df(
        spark,
        "path string",
        [("主板.zip",), ("创业板.zip",), ("a" + "x" * 999,), ("b" + "x" * 999,)],
    )
    ids = {row[0] for row in paths_df.select(text.unique_source_id("path")).collect()}
    assert len(ids) == 4
    assert max(map(len, ids)) < 200


def test_extracts_exchange_from_symbol(check):
    cases = {
        "000001.SZ": "SZ",
        "000001.sz": "sz",
        "a.b.c": "b",
        " 1. SH\u3000": "SH",
        "1.": None,
        "1. .x": None,
        "1": None,
    }
    check(symbols.exchange_of, cases)
    check(
        symbols.has_exchange,
        {symbol: exchange is not None for symbol, exchange in cases.items()},
    )
    assert symbols.get_symbol_exchanges(list(cases)) == set(cases.values()) - {None}


def test_identifies_a_shares(check):
    a_shares = [
        "600000.SH",
        "300750.sz",
        "920001.BJ",
        "888001.BJ",
        "600000",
        "sz000001",
        " 600000 . SH ",
        "6.00000.SH",
    ]
    non_a_shares = [
        "000001.SH",
        "900901.SH",
        "889001.BJ",
        "000001.XSHE",
        "60000.SH",
        "600000.",
        "",
        None,
    ]
    check(
        symbols.is_a_share,
        dict.fromkeys(a_shares, True) | dict.fromkeys(non_a_shares, False),
    )


def test_normalizes_symbols(check):
    variants = [
        "600000.SH",
        "600000.sh",
        "sh600000",
        "600000.xshg",
        "600000",
        "600000.",
        "\u3000600000.SH ",
    ]
    unmapped = ["900901", "60000.SH", "SH600000.SH", "600000.HK", "sh600000.", "", None]
    other_cases = {
        "000001.SH": "000001.SH",
        "8300012.BJSE": "8300012.BJ",
        "301001": "301001.SZ",
    }
    check(
        symbols.standard_symbol,
        dict.fromkeys(variants, "600000.SH") | dict.fromkeys(unmapped) | other_cases,
    )


def test_parses_file_dates_and_timestamps(check):
    day = date(2024, 3, 10)
    invalid = dict.fromkeys(
        ["20240310", "2024-03/10", "2024-02-30", "1899-12-31", "2024-3-10", None]
    )
    check(times.file_date, {"2024-03-10": day, "2024/03/10 15:00:00": day} | invalid)
    timestamps = {
        "2024-03-10 02:30:00.500": at("02:30"),
        "2024/03/10T09:31:00": at("09:31"),
    }
    check(
        times.file_timestamp,
        timestamps | dict.fromkeys(["2024-03-10 09:31", "2024-03-10 24:00:00"]),
    )


def test_parses_payload_dates_and_timestamps(check):
    timestamps = dict.fromkeys(
        [
            "2024-03-10 02:30:00",
            "2024-03-10T02:30:00",
            " 20240310023000 ",
            "1710009000000",
        ],
        at("02:30"),
    )
    dates = ["20240310", "2024-03-10", "2024-03-10 junk"]
    invalid = dict.fromkeys(
        ["2024/03/10", "2024-3-1", "20240230", "1704122400", "", None]
    )
    check(times.payload_timestamp, timestamps | dict.fromkeys(dates) | invalid)
    check(
        times.payload_date,
        dict.fromkeys([*timestamps, *dates], date(2024, 3, 10)) | invalid,
    )


def test_minute_keys_and_buckets_ignore_session_time_zone(check):
    check(times.minute_key, {at("02:30:59"): "202403100230"}, "timestamp_ntz")
    bucket_ends = {
        at("02:31"): at("02:35"),
        at("09:35"): at("09:35"),
        at("09:35:00.000001"): at("09:40"),
    }
    check(
        lambda time: times.bucket_end(time, 5),
        bucket_ends | {at("23:58"): datetime(2024, 3, 11)},
        "timestamp_ntz",
    )


def test_session_minutes(check):
    in_session = {at("09:31"): 1, at("11:30"): 120, at("13:01"): 121, at("15:00"): 240}
    invalid = dict.fromkeys(
        map(at, ["09:30", "11:31", "13:00", "15:01", "10:15:30", "10:15:00.001"])
    )
    check(sessions.session_minute, in_session | invalid, "timestamp_ntz")
    check(
        lambda n: sessions.session_minute_time("DATE '2024-03-10'", n),
        {n: t for t, n in in_session.items()},
        "int",
    )


def test_month_windows_are_clipped_to_date_range(spark):
    def get_windows(start: str, end: str) -> list | None:
        windows = (
            spark.range(1)
            .select(times.month_windows(f"DATE '{start}'", f"DATE '{end}'"))
            .first()[0]
        )
        return windows and [f"{first:%m-%d} {last:%m-%d}" for first, last in windows]

    assert get_windows("2020-01-31", "2020-03-01") == [
        "01-31 01-31",
        "02-01 02-29",
        "03-01 03-01",
    ]
    assert get_windows("2020-01-15", "2020-01-14") is None
