"""Locate bars, ticks and sector codes in the service's JSON bodies.

Bodies can be arbitrarily nested and have no fixed schema, so the search runs in Python on the executors. It only
locates objects; Spark casts, filters and deduplicates them. Each finder yields ``(symbol, objects)``.
"""

import json
import re
import sys
from collections.abc import Callable, Iterator

from barhouse.functions.text import WHITE_SPACE

SymbolItems = Iterator[tuple[str, list[dict]]]

# The keys under which vendors nest a reply, a symbol's bars and a symbol's ticks, in order of precedence.
ENVELOPE_KEYS = ("data", "result", "items")
BAR_CONTAINER_KEYS = ("kline", "klines", "bars", "data", "items", "result")
TICK_CONTAINER_KEYS = ("tick", "ticks", "data", "items", "result")

# The arrays to read from columnar bar payloads, and the keys that identify that format.
COLUMN_KEYS = "time timestamp datetime date open high low close volume amount turnover adj_factor".split()
COLUMNAR_MARKER_KEYS = ("open", "close", "time", "date")

# The keys that identify an object as a single bar, and the aliases for a tick's time.
SINGLE_BAR_MARKER_KEYS = ("open", "high", "low", "close")
TICK_TIME_KEYS = ("time", "timestamp", "datetime")

_is_symbol = re.compile(r"[A-Za-z0-9_]+\.[A-Za-z0-9_]+").fullmatch


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def parse_body(body: str | None):
    """Parse a body as strict JSON, preserving the original text of numbers as bytes.

    Return None for a missing or blank body. Raise ValueError for any other invalid JSON.
    """
    if not body or not body.strip(WHITE_SPACE):
        return None
    options = {
        "parse_int": str.encode,
        "parse_float": str.encode,
        "parse_constant": _reject_constant,
    }
    try:
        return json.loads(body, **options)
    except RecursionError:
        return _parse_deeply_nested(body, json.JSONDecoder(**options))


def _parse_deeply_nested(body: str, decoder: json.JSONDecoder):
    """Parse with the standard library's slower pure-Python scanner, whose depth is not limited by the C stack."""
    decoder.scan_once, original_limit = (
        json.scanner.py_make_scanner(decoder),
        sys.getrecursionlimit(),
    )
    sys.setrecursionlimit(original_limit + 2 * (body.count("[") + body.count("{")))
    try:
        return decoder.decode(body)
    finally:
        sys.setrecursionlimit(original_limit)


def to_json_text(value) -> str:
    """Serialize part of a parsed body back to JSON."""
    fragments, stack = [], [value]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            stack += reversed(
                [b"[", *[token for item in node for token in (b",", item)][1:], b"]"]
            )
        elif isinstance(node, dict):
            stack += reversed(
                [
                    b"{",
                    *[token for key in node for token in (b",", key, b":", node[key])][
                        1:
                    ],
                    b"}",
                ]
            )
        else:
            fragments.append(
                node.decode()
                if isinstance(node, bytes)
                else json.dumps(node, ensure_ascii=False)
            )
    return "".join(fragments)


def _iter_symbol_containers(
    body, expand_array: Callable[[list], list[tuple]]
) -> Iterator[tuple]:
    """Yield each symbol and the value that contains its data, in reply order."""
    stack = [(None, body)]
    while stack:
        symbol, node = stack.pop()
        if isinstance(symbol, str):
            yield symbol, node
        elif isinstance(node, list):
            stack += reversed(expand_array(node))
        elif isinstance(node, dict):
            stack += [entry for entry in reversed(node.items()) if _is_symbol(entry[0])]
            stack += [(None, node.get(key)) for key in reversed(ENVELOPE_KEYS)]


def _find_innermost(
    container, keys: tuple[str, ...], extract: Callable[..., list]
) -> list:
    """Return the first non-empty result of ``extract``, trying the values under ``keys`` before their parent."""
    candidates, stack = [], [container]
    while stack:
        candidates.append(node := stack.pop())
        if isinstance(node, dict):
            stack += [node[key] for key in keys if key in node]
    return next(filter(None, map(extract, reversed(candidates))), [])


def _extract_objects(node) -> list[dict]:
    return [
        item
        for item in (node if isinstance(node, list) else [node])
        if isinstance(item, dict)
    ]


def _extract_bars(node) -> list[dict]:
    if not isinstance(node, dict):
        return _extract_objects(node)
    columns = {key: node[key] for key in COLUMN_KEYS if isinstance(node.get(key), list)}
    num_bars = (
        0
        if columns.keys().isdisjoint(COLUMNAR_MARKER_KEYS)
        else max(map(len, columns.values()))
    )
    bars = [
        {key: values[i] for key, values in columns.items() if i < len(values)}
        for i in range(num_bars)
    ]
    return bars or ([] if node.keys().isdisjoint(SINGLE_BAR_MARKER_KEYS) else [node])


def _extract_ticks(node) -> list[dict]:
    return [
        item
        for item in _extract_objects(node)
        if next((item[key] for key in TICK_TIME_KEYS if key in item), None) is not None
    ]


def find_bars(body) -> SymbolItems:
    """Find bars under symbol keys or in array items that have a ``stock_code`` or ``code``."""

    def key_by_symbol(array: list) -> list[tuple]:
        return [
            (item.get("stock_code", item.get("code")), item)
            for item in _extract_objects(array)
        ]

    for symbol, container in _iter_symbol_containers(body, key_by_symbol):
        yield symbol, _find_innermost(container, BAR_CONTAINER_KEYS, _extract_bars)


def find_ticks(body) -> SymbolItems:
    """Find ticks: objects under a symbol key that have a non-null time."""
    for symbol, container in _iter_symbol_containers(
        body, lambda array: [(None, item) for item in array]
    ):
        yield symbol, _find_innermost(container, TICK_CONTAINER_KEYS, _extract_ticks)


def _extract_codes(item) -> list:
    match item:
        case {"stock_list": list(codes)}:
            return codes
        case {"stock_code": code}:
            return [code]
    return [item]


def find_codes(body) -> SymbolItems:
    """Yield a sector's codes from the first list that contains string codes, each paired with one empty object."""
    codes, stack = [], [body]
    while stack and not codes:
        node = stack.pop()
        if isinstance(node, dict) and isinstance(node.get("stock_list"), list):
            stack.append([node])
        elif isinstance(node, dict):
            stack += map(node.get, reversed(ENVELOPE_KEYS))
        elif isinstance(node, list):
            codes = [
                code
                for item in node
                for code in _extract_codes(item)
                if isinstance(code, str)
            ]
    return ((code, [{}]) for code in codes)
