"""Slow, pure-Python reference readers for the staged tables. They share no code with the library."""

import io
import json
import math
import re
import unicodedata
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import cached_property

import pyarrow.parquet as pq

BAR_FIELDS = "open high low close volume amount".split()
CELLS = {
    "daily": """open high low close volume turnover factor prev_close avg_price high_limit low_limit
                turnover_rate amp_rate quote_rate is_paused is_st""".split(),
    "minute": "open high low close factor volume turnover turnover_rate is_paused".split(),
    "index": "open high low close volume turnover unused prev_close".split(),
}
DELIVERY_TABLES = {
    "daily": "daily_archives",
    "minute": "minute_archives",
    "index": "index_files",
}
BAR_ALIASES = [
    aliases.split()
    for aliases in """time timestamp trade_time datetime date t | open o | high h | low l | close c | volume vol v
        | amount amt turnover value | turnover_rate turnrate | adj_factor factor
        | open_interest openInterest openInt oi | settle settlement settle_price lastSettlementPrice""".split(
        "|"
    )
]
TICK_MEASURES = "last_price open high low last_close amount volume pvolume last_settlement_price".split() + [
    f"{side}_{level}"
    for side in ("ask_price", "bid_price", "ask_vol", "bid_vol")
    for level in range(1, 6)
]

_WHITESPACE = "\t\n\v\f\r\x85" + "".join(
    c for c in map(chr, range(0x3001)) if unicodedata.category(c)[0] == "Z"
)


def select_fields(row: dict, names, **extra_fields) -> dict:
    return {
        name: row.get(name)
        for name in (names.split() if isinstance(names, str) else names)
    } | extra_fields


def group_rows(rows, *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def get_last_by_key(rows, *key_columns: str) -> dict[tuple, dict]:
    return {key: group[-1] for key, group in group_rows(rows, *key_columns).items()}


def trim(text: str) -> str:
    return text.strip(_WHITESPACE)


def finite(value: float | None) -> float | None:
    return value if value is not None and math.isfinite(value) else None


def all_positive(*values: float | None) -> bool:
    return all((finite(value) or 0) > 0 for value in values)


def exchange(symbol: str | None) -> str | None:
    return trim(((symbol or "") + ".").split(".")[1]) or None


def is_a_share(code: str) -> bool:
    left, dot, suffix = trim(code).rpartition(".")
    digits = re.sub("[^0-9]", "", left if dot else suffix)
    prefixes = {
        "SH": "60[0135]|68[89]",
        "SZ": "00[0-3]|30[01]",
        "BJ": "4[34]0|8[37].|88[0-8]|920",
    }
    exchanges = [
        name
        for name, pattern in prefixes.items()
        if len(digits) >= 6 and re.match(pattern, digits)
    ]
    return trim(suffix).upper() in exchanges if dot else bool(exchanges)


def number(value) -> float | None:
    if isinstance(value, str) and (
        not value.isascii() or "_" in value or value != value.strip()
    ):
        return None
    try:
        return None if isinstance(value, bool) else float(value)
    except (TypeError, ValueError):
        return None


def _instant(text: str, *formats: str) -> datetime | None:
    for fmt in formats:
        try:
            parsed = datetime.strptime(text, fmt)
        except ValueError:
            continue
        if parsed.year >= 1900 and parsed.strftime(fmt) == text:
            return parsed
    return None


def parse_raw_timestamp(raw: str | None) -> datetime | None:
    text = trim(raw or "")
    if re.fullmatch("[0-9]{13}", text):
        return datetime(1970, 1, 1, 8) + timedelta(milliseconds=int(text))
    return _instant(text, "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y%m%d%H%M%S")


def parse_raw_date(raw: str | None) -> date | None:
    text = trim(raw or "")
    timestamp = (
        parse_raw_timestamp(text)
        or _instant(text[:10], "%Y-%m-%d")
        or _instant(text[:8], "%Y%m%d")
    )
    return timestamp and timestamp.date()


def csv_rows(text: str) -> list[list[str]]:
    """Parse CSV text into rows with a character-level state machine."""
    rows, cells, raw, state = [], [""], "", "start"
    for character in text.removeprefix("\ufeff"):
        if state == "quoted":
            state = "closing" if character == '"' else "quoted"
            cells[-1] += "" if character == '"' else character
        elif character == '"' and state in ("start", "closing"):
            cells[-1] += '"' if state == "closing" else ""
            state = "quoted"
        elif character == ",":
            cells, state = [*cells, ""], "start"
        elif character == "\n":
            rows += [cells] if raw not in ("", "\r") else []
            cells, raw, state = [""], "", "start"
            continue
        else:
            cells[-1] += character
            state = "plain"
        raw += character
    return [
        list(map(trim, row))
        for row in rows + ([cells] if raw not in ("", "\r") else [])
    ]


def read_file_records(file: dict, dataset: str) -> list[dict] | None:
    """Return a delivered file's records in order, or None if the file is unreadable."""
    texts = [file["content"]]
    if dataset != "index":
        try:
            archive = zipfile.ZipFile(io.BytesIO(file["content"]))
            entries = [
                entry
                for entry in archive.infolist()
                if entry.filename.lower().endswith(".csv")
            ]
            texts = [archive.read(entry).decode(errors="replace") for entry in entries]
        except (zipfile.BadZipFile, zlib.error, EOFError):
            return None
    time_formats, length = (
        ([" %H:%M:%S", "T%H:%M:%S"], 19) if dataset == "minute" else ([""], 10)
    )
    formats = [
        date_fmt + time_fmt
        for date_fmt in ("%Y-%m-%d", "%Y/%m/%d")
        for time_fmt in time_formats
    ]
    records = []
    for member_no, rows in enumerate(map(csv_rows, texts), 1):
        for record_no, cells in enumerate(rows[1:], 1):
            symbol, time_cell, *values = cells + [None] * 18
            ts = _instant((time_cell or "")[:length], *formats)
            violations = {
                "width": len(cells) != len(rows[0]),
                "symbol": not exchange(symbol),
                "time": not ts,
            }
            records.append(
                select_fields(
                    file,
                    "path file_id",
                    dataset=dataset,
                    member_no=member_no,
                    record_no=record_no,
                )
                | {
                    "symbol": symbol,
                    "exchange": exchange(symbol),
                    "time_cell": time_cell,
                    "cell_count": len(cells),
                }
                | {
                    "time": ts and (ts if dataset == "minute" else ts.date()),
                    "trade_date": ts and ts.date(),
                }
                | {
                    "reason": next(
                        (reason for reason, failed in violations.items() if failed),
                        None,
                    )
                }
                | dict(zip(CELLS[dataset], map(number, values)), texts=values)
            )
    return records


def _first_present(item: dict, keys):
    return ([item[key] for key in keys if key in item] + [None])[0]


def _as_text(value) -> str | None:
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def _iter_symbol_containers(node, for_bars: bool):
    if isinstance(node, dict):
        for key in ("data", "result", "items"):
            yield from _iter_symbol_containers(node.get(key), for_bars)
        yield from (
            (key, value)
            for key, value in node.items()
            if re.fullmatch(r"\w+\.\w+", key, re.ASCII)
        )
    for item in node if isinstance(node, list) else ():
        code = (
            _first_present(item, ["stock_code", "code"])
            if for_bars and isinstance(item, dict)
            else None
        )
        if isinstance(code, str):
            yield code, item
        elif isinstance(item, dict) or not for_bars:
            yield from _iter_symbol_containers(item, for_bars)


def _extract_bars(node) -> list[dict]:
    if not isinstance(node, dict):
        return (
            [item for item in node if isinstance(item, dict)]
            if isinstance(node, list)
            else []
        )
    for key in ("kline", "klines", "bars", "data", "items", "result"):
        if bars := _extract_bars(node.get(key)):
            return bars
    rows = defaultdict(dict)
    if any(
        isinstance(node.get(key), list) for key in ("open", "close", "time", "date")
    ):
        for key in (
            "time",
            "timestamp",
            "datetime",
            "date",
            *BAR_FIELDS,
            "turnover",
            "adj_factor",
        ):
            for index, value in enumerate(
                node[key] if isinstance(node.get(key), list) else ()
            ):
                rows[index][key] = value
    return list(rows.values()) or [node] * any(key in node for key in BAR_FIELDS[:4])


def _extract_ticks(node) -> list[dict]:
    for key in (
        ("tick", "ticks", "data", "items", "result") if isinstance(node, dict) else ()
    ):
        if ticks := _extract_ticks(node.get(key)):
            return ticks
    objects = [
        item
        for item in (node if isinstance(node, list) else [node])
        if isinstance(item, dict)
    ]
    return [
        item
        for item in objects
        if _first_present(item, ["time", "timestamp", "datetime"]) is not None
    ]


def _extract_sector_codes(node) -> list[str]:
    def get_codes(item) -> list:
        if isinstance(item, dict):
            codes = item.get("stock_list")
            return [
                c
                for c in (
                    codes if isinstance(codes, list) else [item.get("stock_code")]
                )
                if isinstance(c, str)
            ]
        return [item] if isinstance(item, str) else []

    if isinstance(node, list):
        return [code for item in node for code in get_codes(item)]
    if not isinstance(node, dict):
        return []
    if isinstance(node.get("stock_list"), list):
        return get_codes(node)
    return (
        _extract_sector_codes(node.get("data"))
        or _extract_sector_codes(node.get("result"))
        or _extract_sector_codes(node.get("items"))
    )


def _is_daily(bar: dict) -> bool:
    return bool(bar["period"] == "1d" and bar["exchange"] and bar["time"])


class StagedTables:
    """Reference reader for a directory of staged tables."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def rows(self, table: str, order_by: str) -> list[dict]:
        return (
            pq.read_table(f"{self.data_dir}/{table}.parquet")
            .sort_by(order_by)
            .to_pylist()
        )

    def deliveries(self, dataset: str) -> list[dict]:
        """Return each delivery with an importable path, plus its ``records``, ``valid`` subset and manifest ``key``."""
        files = []
        for file in self.rows(DELIVERY_TABLES[dataset], "file_id"):
            extension_matches = (
                file["path"].lower().endswith(".csv" if dataset == "index" else ".zip")
            )
            if extension_matches and (dataset == "minute" or "/" not in file["path"]):
                records = read_file_records(file, dataset)
                key = (
                    f"{file['path']}\t{file['size_bytes']}\t{file['mtime_ms'] // 1000}"
                )
                files.append(
                    file
                    | {
                        "records": records,
                        "valid": [r for r in records or () if not r["reason"]],
                        "key": key,
                    }
                )
        return files

    def files(self, dataset: str) -> list[dict]:
        return [
            file
            for _, file in sorted(
                get_last_by_key(self.deliveries(dataset), "path").items()
            )
        ]

    def valid_records(self, dataset: str) -> list[dict]:
        return [record for file in self.files(dataset) for record in file["valid"]]

    def replies(self, table: str) -> list[dict]:
        """Return replies in ID order, each with its ``failure`` reason and parsed ``payload``."""
        replies = self.rows(table, "reply_id")
        for reply in replies:
            reply["payload"] = reply["failure"] = None
            if reply["status"] not in range(200, 300):
                reply["failure"] = (
                    "no_response" if reply["status"] is None else "http_error"
                )
            elif trim(reply["body"] or ""):
                try:
                    reply["payload"] = json.loads(reply["body"], parse_constant=int)
                except ValueError:
                    reply["failure"] = "bad_json"
        return replies

    @cached_property
    def bars(self) -> list[dict]:
        return self.bars_of("market_replies")

    def bars_of(self, table: str) -> list[dict]:
        """Return all bars in reply order, each with the columns of its source reply."""
        bars = []
        known_keys = {key for aliases in BAR_ALIASES for key in aliases}
        for reply in self.replies(table):
            counts = Counter()
            for symbol, container in _iter_symbol_containers(
                reply["payload"], for_bars=True
            ):
                for item in _extract_bars(container):
                    counts[symbol] += 1
                    raw = _as_text(_first_present(item, BAR_ALIASES[0]))
                    bars.append(
                        reply
                        | {
                            "symbol": symbol,
                            "exchange": exchange(symbol),
                            "bar_no": counts[symbol],
                            "ts_raw": raw,
                        }
                        | {
                            "time": parse_raw_date(raw),
                            "extras": {
                                k: v for k, v in item.items() if k not in known_keys
                            },
                        }
                        | {
                            aliases[0]: number(_first_present(item, aliases))
                            for aliases in BAR_ALIASES[1:]
                        }
                    )
        return bars

    @cached_property
    def daily_reply_bars(self) -> list[dict]:
        return list(filter(_is_daily, self.bars))

    @cached_property
    def backfill_bars(self) -> list[dict]:
        return list(filter(_is_daily, self.bars_of("backfill_replies")))

    @cached_property
    def ticks(self) -> list[dict]:
        """All ticks in reply order, with unparsed timestamps."""
        ticks = []
        camel_case_keys = {
            name: re.sub("_(.)", lambda match: match[1].upper(), name)
            for name in TICK_MEASURES
        }
        for reply in self.replies("tick_replies"):
            counts = Counter()
            for symbol, container in _iter_symbol_containers(
                reply["payload"], for_bars=False
            ):
                for item in _extract_ticks(container):
                    counts[symbol] += 1
                    ticks.append(
                        select_fields(
                            reply,
                            "reply_id",
                            symbol=symbol,
                            exchange=exchange(symbol),
                            tick_no=counts[symbol],
                        )
                        | {
                            "time": _as_text(
                                _first_present(item, ["time", "timestamp", "datetime"])
                            )
                        }
                        | {
                            "open_interest": number(
                                _first_present(item, ["openInt", "openInterest"])
                            )
                        }
                        | {"stock_status": _as_text(item.get("stockStatus"))}
                        | {
                            name: number(item.get(key))
                            for name, key in camel_case_keys.items()
                        }
                    )
        return ticks

    @cached_property
    def timed_ticks(self) -> list[dict]:
        return [
            tick | {"time": time}
            for tick in self.ticks
            if (time := parse_raw_timestamp(tick["time"]))
        ]

    @cached_property
    def current_ticks(self) -> list[dict]:
        """The latest tick per (symbol, timestamp), sorted by that key, with non-finite measures set to None."""
        ticks = sorted(get_last_by_key(self.timed_ticks, "symbol", "time").items())
        return [
            tick | {name: finite(tick[name]) for name in TICK_MEASURES}
            for _, tick in ticks
        ]

    @cached_property
    def snapshots(self) -> dict[tuple[str, date], Counter]:
        """Stock code occurrence counts, keyed and sorted by (sector, date)."""
        snapshots = defaultdict(Counter)
        for reply in self.replies("sector_replies"):
            if not reply["failure"]:
                snapshots[reply["sector_name"], reply["fetched_at"].date()].update(
                    _extract_sector_codes(reply["payload"])
                )
        return dict(sorted(snapshots.items()))

    def placeable(self, feed: str) -> list[dict]:
        rows = (
            row | {"exchange": exchange(row["symbol"])}
            for row in self.rows(feed, "seq")
        )
        return [row for row in rows if row["time"] and row["exchange"]]

    def current_bars(self, feed: str) -> list[dict]:
        return [
            bar
            for _, bar in sorted(
                get_last_by_key(self.placeable(feed), "symbol", "time").items()
            )
        ]

    @cached_property
    def returns(self) -> dict[str, dict[date, float]]:
        returns = defaultdict(dict)
        for bar in self.current_bars("daily_feed"):
            if all_positive(bar["close"], bar["pre_close"]) and bar["is_paused"] != 1:
                returns[bar["symbol"]][bar["time"]] = (
                    bar["close"] / bar["pre_close"] - 1
                )
        return dict(returns)
