"""Edge-case rows for every staged table. All data, including the corrupt files and replies, is synthetic."""

import json
import math
import random
from datetime import date, datetime, time, timedelta

from tests.support.build import make_bar, make_delivery, make_zip_bytes

SYMBOLS = [
    *("605808.SH", "600001.SH", "000002.SZ", "430003.BJ") * 4,
    *(
        "600001.sh",
        "sh600001",
        "600001.XSHG",
        "600001",
        "600001.",
        " 600001.SH\u3000",
        "600001. \t",
        "900001",
    ),
    *("a.b.c", ".SH", "", "x.A/B", "x.a=b%20:c", "股票.沪", "x.007", "it's.${x}"),
]
_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.0, 1e-9, 1e12]
_NUMBER_TEXTS = [
    "1.5",
    "2",
    "5.",
    ".5",
    "-1.5e-2",
    "+7",
    "INF",
    "-infinity",
    "-nan",
    "NaN",
    "1e999",
]
_INVALID_NUMBER_TEXTS = [
    "",
    "--",
    "1_000",
    "1.5d",
    "0x1p3",
    " 1.5",
    "١٢",
    ".",
    "e5",
    "1.5\n",
]
_DAYS = [
    date(2023, 9, 15),
    date(2023, 11, 30),
    date(2023, 12, 29),
    date(2023, 12, 31),
    date(2024, 1, 2),
    date(2024, 1, 3),
]
_TIMES_OF_DAY = (
    """00:00 02:30 09:30 09:31 09:35 09:35:00.000001 09:41 10:15:30 11:30 11:30:00.5
    13:00 13:01 15:00 23:59:59""".split()
)
_RAW_TIMES = [
    *(
        "2024-01-02",
        "20240103",
        20240208,
        "2024-02-07T00:00:00",
        "2024-01-02 09:31:00",
        "20240102093100",
    )
    * 3,
    *(
        1704159060000,
        "1704159060500",
        " 20240102 ",
        "2024-01-02 09:34:00",
        "2024-03-10 02:30:00",
        1704159060000.0,
    ),
    *(
        "2024-01-02 24:00:00",
        "2024-02-30",
        "2024/01/02",
        1704122400,
        "18991231",
        "",
        "null",
        None,
        True,
        [1, "a"],
        {},
    ),
]
_BAR_KEYS = "open o high h low l close c volume vol v amount amt turnover value turnrate factor oi settle".split()
_TICK_KEYS = "lastPrice pvolume amount volume askPrice1 bidPrice1 askVol1 bidVol1 bidVol5 openInt openInterest".split()
_PATHS = [
    "odd.{0}",
    "Odd.{1}",
    "主板.{0}",
    "创业板.{0}",
    "a b%20+'c'.{0}",
    "sub/x.{0}",
    "_x.{0}",
    "x.{0}.tmp",
    ".{0}",
]
_BAD_BODIES = [
    None,
    "",
    " \u3000\n",
    "null",
    "7",
    "{",
    "[1,]",
    "{} x",
    "[NaN]",
    "\ufeff{}",
    "<html></html>",
    "\x1f",
]


class EdgeCaseGenerator(random.Random):
    """Seeded generator of edge-case rows. IDs are negative so the rows can be appended to regular test data."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self._ids = iter(self.sample(range(-1_000_000, 0), 50_000))

    def tables(self) -> dict[str, list[dict]]:
        minute_archives = self._files(
            "zip",
            11,
            ["2024-03-01 09:31:00", "2024/03/01T09:32:00.5", "2024-03-10 02:30:00"],
        )
        hot_key = {"symbol": "600001.SH", "time": datetime(2024, 1, 2, 9, 35)}
        minute_rows = [
            self._minute_row() | (hot_key if n >= 500 else {}) for n in range(2_600)
        ]
        return {
            "daily_feed": [self._daily_row() for _ in range(400)]
            + self._spiked_series(),
            "minute_feed": minute_rows + self.sample(minute_rows, 50),
            "daily_archives": self._files(
                "zip", 18, ["2024-01-02", "2024/01/03", "2024-02-08 junk"]
            ),
            "minute_archives": minute_archives,
            "index_files": self._files(
                "csv", 10, ["2024-01-02", "2024/01/03", "2023-12-29x"]
            ),
            "manifest_lines": self._lines(
                self._manifest_line(file) for file in minute_archives
            ),
            "universe_lines": self._lines(
                [
                    *SYMBOLS,
                    "",
                    "\t",
                    "# note",
                    " #x",
                    "600001.SH # remark",
                    "😀.SH",
                    "￮",
                ]
            ),
            "market_replies": [self._market_reply() for _ in range(250)],
            "tick_replies": [
                self._reply(self._envelope(4, self._tick)) for _ in range(250)
            ],
            "sector_replies": [self._sector_reply() for _ in range(60)],
            "instruments": [self._instrument() for _ in range(120)],
            "sync_runs": [self._sync_run(run_id) for run_id in range(-200, 0)],
            "backfill_replies": [self._market_reply() for _ in range(150)],
            "load_log": [self._log_entry() for _ in range(150)],
        }

    def _maybe(self, value):
        return value if self.random() < 0.85 else None

    def _number(self) -> float | None:
        return self.choice(
            _NUMBERS if self.random() < 0.2 else [9.0, 10.0, 10.004, 11.0, 15.0]
        )

    def _instant(self) -> datetime:
        day = self.choice([*_DAYS[-2:], date(2024, 3, 10)])
        return datetime.combine(day, time.fromisoformat(self.choice(_TIMES_OF_DAY)))

    def _feed_row(self, extra_measures: str) -> dict:
        return {
            "seq": next(self._ids),
            "symbol": self._maybe(self.choice(SYMBOLS)),
            "source": self.choice(["live_a", "live_a", "unknown", "", None]),
            **{
                name: self._number()
                for name in f"open high low close volume amount {extra_measures}".split()
            },
        }

    def _daily_row(self) -> dict:
        return self._feed_row(
            "pre_close adj_factor high_limit low_limit turnover_rate"
        ) | {
            "time": self._maybe(self.choice(_DAYS)),
            "is_paused": self.choice([0.0, 0.0, 1.0, 2.0, None, math.nan]),
            "ingested_at": self.choice(
                [
                    datetime(2023, 12, 1, 18),
                    datetime(2023, 12, 31, 23),
                    datetime(2024, 1, 1),
                ]
            ),
        }

    def _spiked_series(self) -> list[dict]:
        """Build daily bars that pass the static validation rules but include one 100x price outlier."""
        closes = enumerate(
            zip(_DAYS, [10.0, 10.0, 1000.0, 10.0, 10.0, 10.0]), -2_000_000
        )
        return [
            make_bar(seq, "699999.SH", day, close, source="api")
            for seq, (day, close) in closes
        ]

    def _minute_row(self) -> dict:
        event_time = self._instant()
        return self._feed_row("") | {
            "time": self._maybe(event_time),
            "trade_count": self._maybe(self.randrange(9)),
            "ingested_at": event_time
            + timedelta(
                seconds=self.choice([-30, 0, 0, 60, 60.5, 300, 600, 601, 90_000])
            ),
        }

    def _lines(self, lines) -> list[dict]:
        return [{"line_id": next(self._ids), "line": line} for line in lines]

    def _manifest_line(self, file: dict) -> str:
        key = f"{file['path']}\t{file['size_bytes']}\t{file['mtime_ms'] // 1000}"
        return self.choice(
            [key, f" {key}\r", key[:-1], file["path"], "", "gone.zip\t1\t1", "", ""]
        )

    def _csv(self, num_columns: int, times: list[str]) -> str:
        num_columns += self.choice([0, 0, 0, -4, 2])
        lines = [self.choice(["", "\ufeff", "\n"]) + ",".join(["h"] * num_columns)]
        for _ in range(self.randrange(30)):
            time_cell = self.choice(
                times * 4
                + [
                    "2024-02-30 09:31:00",
                    "20240102",
                    "2024-01/02",
                    "1899-12-31 09:31:00",
                    "",
                ]
            )
            cells = [
                self.choice(SYMBOLS),
                time_cell,
                *self.choices(
                    _NUMBER_TEXTS * 3 + _INVALID_NUMBER_TEXTS[:-1], k=num_columns
                ),
            ]
            cell_formats = ["{}"] * 12 + [
                '"{}"',
                "\t{}\u3000",
                '"{},0"',
                '"{}\n"',
                '"{}""x"',
                '{}"',
                '"{}" ',
            ]
            cell_count = self.choice(
                [num_columns] * 8 + [1, num_columns - 1, num_columns + 1]
            )
            lines += [
                ",".join(
                    self.choice(cell_formats).format(cell)
                    for cell in cells[:cell_count]
                )
            ]
            lines += self.choice([[]] * 8 + [[""], [" "], ['""']])
        return self.choice(["\n", "\r\n"]).join(lines) + self.choice(
            ["", "\n", '\n600001.SH,"cut\nshort']
        )

    def _files(self, extension: str, num_columns: int, times: list[str]) -> list[dict]:
        files = []
        for path in _PATHS * 2:
            content = self._csv(num_columns, times)
            if extension == "zip":
                gb18030_csv = self._csv(num_columns, times).encode("gb18030")
                content = make_zip_bytes(
                    {
                        "z.csv": content,
                        "notes.txt": "x",
                        "empty.csv": "",
                        "in/a.CSV": gb18030_csv,
                    }
                )
                content = self.choice(
                    [content] * 6
                    + [
                        content[:-9],
                        content[:60] + b"?" + content[61:],
                        make_zip_bytes({}),
                    ]
                )
            files.append(
                make_delivery(
                    next(self._ids), path.format(extension, extension.upper()), content
                )
            )
        return files

    def _value(self):
        return self.choice(
            [9, 10.0, 10.25, 11] * 8
            + _NUMBER_TEXTS
            + _INVALID_NUMBER_TEXTS
            + [None, True, [1], {}, 0, -1, 1e21]
        )

    def _fields(self, keys: list[str], count: int, make_value) -> dict:
        return {key: make_value() for key in self.sample(keys, count)}

    def _bar(self) -> dict:
        if self.random() < 0.2:
            columns = self._fields(
                _BAR_KEYS, 6, lambda: [self._value() for _ in range(self.randrange(4))]
            )
            return columns | self._fields(
                ["time", "timestamp", "date"],
                2,
                lambda: self.choices(_RAW_TIMES, k=self.randrange(4)),
            )
        time_fields = self._fields(
            ["time", "trade_time", "date", "t"],
            self.choice([0, 1, 1, 2]),
            lambda: self.choice(_RAW_TIMES),
        )
        extras = self._fields(
            ["Close", "币种", 'a"b', "", "x.y"], self.choice([0, 0, 2]), self._value
        )
        return (
            self._fields(_BAR_KEYS, self.randrange(12), self._value)
            | time_fields
            | extras
        )

    def _tick(self) -> dict:
        time_fields = self._fields(
            ["time", "timestamp", "datetime"],
            self.choice([0, 1, 1, 2]),
            lambda: self.choice(_RAW_TIMES),
        )
        return (
            self._fields(
                [*_TICK_KEYS, "stockStatus"], self.randrange(8, 13), self._value
            )
            | time_fields
        )

    def _holder(self, depth: int, make_item):
        draw = self.random()
        if draw < 0.4:
            return [
                self.choice(
                    [make_item(), make_item(), make_item(), {}, 3, [make_item()]]
                )
                for _ in range(self.randrange(5))
            ]
        if draw < 0.6 or not depth:
            return self.choice(
                [make_item(), make_item(), None, json.dumps([make_item()])]
            )
        keys = ["kline", "klines", "bars", "tick", "ticks", "data", "items", "result"]
        return self.choice([{}, make_item()]) | self._fields(
            keys, 2, lambda: self._holder(depth - 1, make_item)
        )

    def _envelope(self, depth: int, make_item):
        if depth and self.random() < 0.3:
            symbol_fields = self._fields(
                ["stock_code", "code"],
                self.randrange(3),
                lambda: self.choice([*SYMBOLS, None, 600001]),
            )
            return [
                self._envelope(depth - 1, make_item),
                symbol_fields
                | self.choice([make_item(), {"data": self._holder(1, make_item)}]),
                "x",
            ]
        nested = self._fields(
            ["data", "result", "items"],
            min(depth, self.randrange(3)),
            lambda: self._envelope(depth - 1, make_item),
        )
        return self._fields(SYMBOLS, 2, lambda: self._holder(2, make_item)) | nested

    def _reply(self, payload) -> dict:
        # Renaming "vol" to "volume" introduces duplicate keys in some JSON objects.
        body = json.dumps(payload, ensure_ascii=self.random() < 0.5).replace(
            '"vol"', '"volume"'
        )
        return {
            "reply_id": next(self._ids),
            "vendor": self.choice(["vendor_a", "a/b c", ""]),
            "fetched_at": self._instant(),
            "status": self.choice([200] * 12 + [204, 299, 199, 300, 500, None]),
            "body": body if self.random() < 0.85 else self.choice(_BAD_BODIES),
        }

    def _market_reply(self) -> dict:
        return self._reply(self._envelope(4, self._bar)) | {
            "run_id": self._maybe(self.randrange(-40, 0)),
            "batch_no": self.randrange(2),
            "period": self.choice(["1d"] * 4 + ["1m"] * 3 + ["5m", "daily"]),
            "start_date": self.choice(_DAYS[2:]),
            "end_date": self.choice(_DAYS[4:]),
            "stock_codes": self.choices([*SYMBOLS, None], k=self.randrange(5)),
        }

    def _codes(self, depth: int):
        codes = self.choices(
            [*SYMBOLS, "600001.SZ", None, 7], k=self.choice([0, 0, 3, 8])
        )
        if depth and self.random() < 0.5:
            nested = self._fields(
                ["data", "result", "items"], 2, lambda: self._codes(depth - 1)
            )
            return nested | self.choice(
                [
                    {},
                    {},
                    {"stock_list": codes},
                    {"stock_list": "x"},
                    {"stock_code": "600009.SH"},
                ]
            )
        return self.choice(
            [
                codes,
                [codes],
                [
                    {"stock_list": self._maybe(codes), "stock_code": "600009.SH"},
                    *codes[:1],
                ],
            ]
        )

    def _sector_reply(self) -> dict:
        return self._reply(self._codes(3)) | {
            "sector_name": self.choice(["沪深A股", "banks", "", "沪深A股 "])
        }

    def _instrument(self) -> dict:
        return {
            "seq": next(self._ids),
            "symbol": self._maybe(self.choice(SYMBOLS)),
            "exchange": self.choice(["SH", None]),
            "name": self._maybe("name"),
            "list_date": self.choice([None, None, *_DAYS[2:5]]),
            "delist_date": self.choice([None, None, None, _DAYS[0], _DAYS[-1]]),
            "asset_type": self._maybe("stock"),
            "board": self._maybe("main"),
            "is_active": self._maybe(self.random() < 0.9),
            "updated_at": self._maybe(
                datetime.combine(self.choice(_DAYS), time(self.choice([0, 12])))
            ),
        }

    def _log_entry(self) -> dict:
        table_names = [
            "daily_bars",
            "minute_bars_1m",
            "Daily_Bars",
            " daily_bars",
            "",
            "foreign",
            "主板/" * 99,
            None,
        ]
        partition_keys = [
            "exchange=SH/year=2024/month=01",
            "trade_date=2024-03-10/exchange=SH",
            "rejected",
            " ",
            "",
            None,
        ]
        return {
            "entry_id": next(self._ids),
            "table_name": self.choice(table_names),
            "partition_key": self.choice(partition_keys),
            "new_rows": self.choice([0, 1, -1, 2**31 - 1, None]),
            "status": self.choice(["ok", "ok", "OK", "ok ", "failed", None]),
            "ingested_at": datetime(2024, 1, 1),
        }

    def _sync_run(self, run_id: int) -> dict:
        dates = [
            "2023-12-31",
            " 20240115\u3000",
            "2024-02-29",
            "20240301",
            "1999-01-31",
        ] * 4
        dates += [
            "2023-02-29",
            "2024-1-2",
            "2024-0102",
            "18991231",
            "202401020",
            "",
            "２０２４０１０２",
        ]
        return {
            "run_id": run_id,
            "start_date": self.choice(dates),
            "end_date": self.choice(dates),
            "chunk_size": self.choice([None, 1, 200, 200, 0]),
            "fetch_concurrency": self.choice([None, 8, 8, 8, -1]),
            "incremental": self.random() < 0.7,
            "watermark_text": self.choice(
                [None, " \n", "99991231", self.choice(dates), self.choice(dates)]
            ),
        }
