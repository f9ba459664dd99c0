"""Payload parsing tests with hand-written expected results. The malformed bodies are synthetic."""

import json

import pytest

from barhouse.sources import replies
from barhouse.sources.market_bars import bars_of, open_bar_replies
from barhouse.sources.payloads import (
    find_bars,
    find_codes,
    find_ticks,
    to_json_text,
    parse_body,
)
from barhouse.sources.ticks import read_ticks
from tests.support.build import make_df, reply
from tests.support.compare import collect_tuples

A, B = "600000.SH", "000001.SZ"
BAR = {"time": "20240102", "close": "1"}
TICK = {"time": "x"}


def extract_symbol_items(extractor, payload) -> list[tuple]:
    return [
        (symbol, item)
        for symbol, items in extractor(parse_body(json.dumps(payload)))
        for item in items
    ]


@pytest.mark.parametrize(
    "payload, expected",
    [
        ({A: [BAR]}, [(A, BAR)]),
        (
            {A: [{}], "result": {B: [BAR]}, "data": {A: [BAR]}},
            [(A, BAR), (B, BAR), (A, {})],
        ),
        ({A: {"data": [{}, {}], "kline": [], "bars": {"items": [BAR]}}}, [(A, BAR)]),
        ([{"stock_code": "any text", "data": [BAR]}], [("any text", BAR)]),
        ([{"code": A} | BAR], [(A, {"code": A} | BAR)]),
        ({"stock_code": A, "data": [BAR]}, []),
        ([{"stock_code": None, "code": A, "data": [BAR]}], []),
        ([[{A: [BAR]}]], []),
        ({"600000": [BAR], "a.b.c": [BAR], A: json.dumps([BAR])}, []),
        (
            {A: {"time": ["1", "2"], "amount": ["5"], "x": ["7"]}},
            [(A, {"time": "1", "amount": "5"}), (A, {"time": "2"})],
        ),
        ({A: {"t": ["20240102"], "c": ["1"]}}, []),
        ({A: {"open": []}}, [(A, {"open": []})]),
        ({A: [{}, 3, [BAR]]}, [(A, {})]),
    ],
)
def test_bar_shapes(payload, expected):
    assert extract_symbol_items(find_bars, payload) == expected


@pytest.mark.parametrize(
    "payload, expected",
    [
        ([[{A: TICK}]], [(A, TICK)]),
        ({A: {"tick": [{"lastPrice": "1"}], "data": [TICK]}}, [(A, TICK)]),
        ({A: [{"time": None, "timestamp": "x"}]}, []),
        ([{"stock_code": A} | TICK], []),
    ],
)
def test_tick_shapes(payload, expected):
    assert extract_symbol_items(find_ticks, payload) == expected


@pytest.mark.parametrize(
    "payload, expected",
    [
        (
            [
                "A",
                {"stock_list": ["B", 1], "stock_code": "X"},
                {"stock_code": "C"},
                ["D"],
            ],
            "ABC",
        ),
        ({"data": [], "result": {"data": ["A"]}, "items": ["B"]}, "A"),
        ({"stock_list": [], "data": ["A"]}, ""),
        ({"data": {"stock_list": []}, "items": ["B"]}, "B"),
        ({"stock_code": "A"}, ""),
    ],
)
def test_sector_shapes(payload, expected):
    assert (
        "".join(code for code, _ in extract_symbol_items(find_codes, payload))
        == expected
    )


def test_deeply_nested_payload_is_extracted_and_serialized():
    body = (
        '{"data":' * 400
        + f'{{"{A}":'
        + '{"bars":' * 400
        + json.dumps([BAR])
        + "}" * 801
    )
    assert list(find_bars(parse_body(body))) == [(A, [BAR])]
    assert to_json_text(parse_body(body)) == body.replace(" ", "")


@pytest.mark.parametrize(
    "body",
    ["{} x", "[1,]", "[NaN]", "{'a': 1}", "[01]", "\ufeff{}", '"a\tb"', "[" * 100_000],
    ids=range(8),
)
def test_only_strict_json_is_accepted(body):
    with pytest.raises(ValueError):
        parse_body(body)


def test_round_trip_preserves_number_formatting():
    body = '{"a":[1.50,1e3,-0,12345678901234567890123],"币":{"b":null,"c":true}}'
    assert to_json_text(parse_body(body)) == body


def test_first_present_alias_takes_precedence_even_if_invalid(spark):
    body = '{"600000.SH":[{"t":20240102,"open":null,"o":9,"h":true,"l":" 1","c":1,"c":"2.5","x":[1],"y":"\\ud800"}]}'
    bars_df = bars_of(
        open_bar_replies(
            make_df(spark, "market_replies", [reply(1, body)]), extras=True
        )
    )
    assert collect_tuples(
        bars_df, "ts_raw", "open", "high", "low", "close", "extra_json"
    ) == [("20240102", None, None, None, 2.5, '{"x":[1],"y":"?"}')]


def test_tick_fields(spark):
    tick = {
        "time": 1704153600000,
        "stockStatus": 3,
        "bidPrice1": "9.5",
        "askPrice": [9],
        "openInterest": 1,
        "openInt": 2,
    }
    ticks_df = read_ticks(make_df(spark, "tick_replies", [reply(1, {A: tick})]))
    columns = "time", "stock_status", "bid_price_1", "ask_price_1", "open_interest"
    assert collect_tuples(ticks_df, *columns) == [
        ("1704153600000", "3", 9.5, None, 2.0)
    ]


def test_reply_columns_are_preserved_across_output_batches(spark, monkeypatch):
    monkeypatch.setattr(replies, "_ITEMS_PER_BATCH", 4)
    rows = [
        reply(n, {A: [{"close": n}] * (n % 4)} if n % 5 else "{") for n in range(30)
    ]
    bars_df = bars_of(
        open_bar_replies(make_df(spark, "market_replies", rows).coalesce(1))
    )
    assert collect_tuples(bars_df, "reply_id", "close") == [
        (n, n) for n in range(30) if n % 5 for _ in range(n % 4)
    ]


def test_json_of_any_depth_is_parsed():
    depth = 50_000
    body = '{"data":' * depth + '{"1.SH":[{"close":1}]}' + "}" * depth
    assert list(find_bars(parse_body(body))) == [("1.SH", [{"close": b"1"}])]
    with pytest.raises(ValueError):
        parse_body(body[:-1])
