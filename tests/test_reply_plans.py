"""Compare plans that read service replies with brute-force reference implementations."""

import json
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise, takewhile
from statistics import fmean

import pytest

from barhouse.plans import payloads, prices, research, securities, streams, syncing
from tests.support import correlations, models
from tests.support.compare import assert_same_rows
from tests.support.models import (
    BAR_FIELDS,
    finite,
    group_rows,
    get_last_by_key,
    select_fields,
    all_positive,
)

KEYED_BAR_COLUMNS = ["symbol", "exchange", "time", *BAR_FIELDS]
SYNCED_BAR_COLUMNS = [*KEYED_BAR_COLUMNS, "settle", "open_interest"]
REPLY_BAR_COLUMNS = [
    *SYNCED_BAR_COLUMNS,
    "turnover_rate",
    "adj_factor",
    "reply_id",
    "bar_no",
]
ALL_A_SHARES_SECTOR = "沪深A股"


def expected_synced_bars(staged, universe) -> list[dict]:
    bars = get_last_by_key(staged.daily_reply_bars, "symbol", "time").values()
    return [
        bar
        for bar in bars
        if bar["symbol"] in universe
        and date(2024, 1, 1) <= bar["time"] <= date(2024, 3, 27)
    ]


def expected_market_listings(staged) -> dict[str, list[date]]:
    listings = defaultdict(list)
    for (sector, day), codes in staged.snapshots.items():
        for code in filter(
            models.is_a_share, codes if sector == ALL_A_SHARES_SECTOR else ()
        ):
            listings[code].append(day)
    return listings


def expected_peer_sectors(staged) -> list[set[str]]:
    members = defaultdict(set)
    for (sector, _), codes in staged.snapshots.items():
        members[sector].update(codes if sector != ALL_A_SHARES_SECTOR else ())
    return list(members.values())


def mean(values) -> float | None:
    values = list(values)
    return fmean(values) if values else None


@pytest.mark.plan(run=syncing.sync_daily)
def test_sync_daily(result, staged):
    bars = expected_synced_bars(staged, expected_market_listings(staged))
    assert_same_rows(
        result,
        [
            select_fields(
                bar,
                SYNCED_BAR_COLUMNS,
                year=f"{bar['time']:%Y}",
                month=f"{bar['time']:%m}",
            )
            for bar in bars
        ],
    )


@pytest.mark.plan(run=syncing.sync_daily_resume)
def test_sync_daily_resume(result, staged):
    lines = {
        models.trim(row["line"]) for row in staged.rows("universe_lines", "line_id")
    }
    expected = [
        select_fields(
            bar,
            SYNCED_BAR_COLUMNS,
            run_no=1 if bar["time"] <= date(2024, 2, 7) else 2,
            watermark=date(2024, 3, 27),
        )
        for bar in expected_synced_bars(
            staged, {line for line in lines if not line.startswith("#")}
        )
    ]
    assert_same_rows(result, expected)


@pytest.mark.plan(run=syncing.discover_universe)
def test_discover_universe(result, staged):
    expected = [
        {
            "symbol": symbol,
            "position": position,
            "first_seen": min(days),
            "last_seen": max(days),
        }
        for position, (symbol, days) in enumerate(
            sorted(expected_market_listings(staged).items()), 1
        )
    ]
    assert_same_rows(result, expected)


@pytest.mark.plan(run=syncing.advance_watermarks)
def test_advance_watermarks(result, staged):
    incremental_run_ids = {
        run["run_id"]
        for run in staged.rows("sync_runs", "run_id")
        if run["incremental"]
    }
    expected = []
    for (run_id,), replies in group_rows(
        staged.replies("market_replies"), "run_id"
    ).items():
        requests = group_rows(replies, "start_date", "end_date", "batch_no")
        failed = [
            request[:2]
            for request, attempts in requests.items()
            if all(reply["failure"] for reply in attempts)
        ]
        windows = sorted({request[:2] for request in requests})
        committed = list(takewhile(lambda window: window not in failed, windows))
        if run_id in incremental_run_ids:
            expected.append(
                {
                    "run_id": run_id,
                    "windows": len(windows),
                    "committed_windows": len(committed),
                }
                | {
                    "watermark": committed[-1][1] if committed else None,
                    "retry_from": min(failed)[0] if failed else None,
                }
                | {"failed_requests": len(failed)}
            )
    assert_same_rows(result, expected)


@pytest.mark.plan(run=payloads.normalize_bar_replies)
def test_normalize_bar_replies(result, staged):
    columns = [
        "reply_id",
        "bar_no",
        "period",
        "ts_raw",
        *(aliases[0] for aliases in models.BAR_ALIASES[1:]),
    ]
    expected = [
        select_fields(
            bar, columns, stock_code=bar["symbol"], extra_json=bar["extras"] or None
        )
        | {"extra_keys": ",".join(sorted(bar["extras"])) if bar["extras"] else None}
        for bar in staged.bars
    ]
    assert_same_rows(
        [
            row | {"extra_json": json.loads(row["extra_json"] or "null")}
            for row in result
        ],
        expected,
    )


@pytest.mark.plan(run=payloads.to_daily_bars)
def test_to_daily_bars(result, staged):
    assert_same_rows(
        result,
        [select_fields(bar, REPLY_BAR_COLUMNS) for bar in staged.daily_reply_bars],
    )


@pytest.mark.plan(run=payloads.to_minute_bars)
def test_to_minute_bars(result, staged):
    bars = [bar for bar in staged.bars if bar["period"] == "1m" and bar["exchange"]]
    assert_same_rows(
        result,
        [
            select_fields(
                bar,
                [*REPLY_BAR_COLUMNS, "ts_raw"],
                time=models.parse_raw_timestamp(bar["ts_raw"]),
            )
            for bar in bars
        ],
    )


@pytest.mark.plan(run=payloads.normalize_tick_quotes)
def test_normalize_tick_quotes(result, staged):
    assert_same_rows(result, staged.ticks)


@pytest.mark.plan(run=payloads.profile_extra_fields)
def test_profile_extra_fields(result, staged):
    json_type_names = {
        list: "array",
        bool: "boolean",
        type(None): "null",
        int: "number",
        float: "number",
        dict: "object",
        str: "string",
    }
    extra_field_rows = [
        bar | {"extra_key": key, "type": json_type_names[type(value)]}
        for bar in staged.bars
        for key, value in bar["extras"].items()
    ]
    expected = [
        select_fields(
            group[0],
            "vendor period extra_key",
            bar_count=len(group),
            reply_count=len(group_rows(group, "reply_id")),
        )
        | {
            "first_seen": min(bar["fetched_at"] for bar in group),
            "last_seen": max(bar["fetched_at"] for bar in group),
        }
        | {"json_types": ",".join(sorted({bar["type"] for bar in group}))}
        for group in group_rows(
            extra_field_rows, "vendor", "period", "extra_key"
        ).values()
    ]
    assert_same_rows(result, expected)


def expected_audited_replies(staged) -> list[dict]:
    bars_by_reply = group_rows(staged.bars, "reply_id")
    expected = []
    for reply in staged.replies("market_replies"):
        bars = bars_by_reply[reply["reply_id"],]
        requested = set(reply["stock_codes"]) - {None}
        returned = {bar["symbol"] for bar in bars}
        days = [bar["time"] for bar in bars if bar["time"]]
        expected.append(
            select_fields(
                reply,
                "reply_id vendor period",
                outcome=reply["failure"] or ("ok" if bars else "empty"),
            )
            | {"bar_count": len(bars), "undated_bars": len(bars) - len(days)}
            | {
                "outside_bars": sum(
                    not reply["start_date"] <= day <= reply["end_date"] for day in days
                )
            }
            | {
                "asked_symbols": len(requested),
                "missing_symbols": len(requested - returned),
                "unasked_symbols": len(returned - requested),
            }
        )
    return expected


@pytest.mark.plan(run=payloads.audit_market_replies)
def test_audit_market_replies(result, staged):
    assert_same_rows(result, expected_audited_replies(staged))


@pytest.mark.plan(run=payloads.vendor_scorecard)
def test_vendor_scorecard(result, staged):
    expected = []
    for replies in group_rows(
        expected_audited_replies(staged), "vendor", "period"
    ).values():
        successful = [reply for reply in replies if reply["outcome"] in ("ok", "empty")]
        requested, missing = (
            sum(reply[name] for reply in successful)
            for name in ("asked_symbols", "missing_symbols")
        )
        expected.append(
            select_fields(
                replies[0],
                "vendor period",
                replies=len(replies),
                failed_replies=len(replies) - len(successful),
            )
            | {"empty_replies": sum(not reply["bar_count"] for reply in successful)}
            | {"bars": sum(reply["bar_count"] for reply in successful)}
            | {
                "stray_bars": sum(
                    reply["undated_bars"] + reply["outside_bars"]
                    for reply in successful
                )
            }
            | {
                "symbol_coverage": (
                    (requested - missing) / requested if requested else None
                )
            }
        )
    assert_same_rows(result, expected)


@pytest.mark.plan(run=payloads.vendor_disagreements)
def test_vendor_disagreements(result, staged):
    vendor_bars = get_last_by_key(
        staged.daily_reply_bars, "symbol", "time", "vendor"
    ).values()
    expected = []
    for bars in group_rows(
        (bar for bar in vendor_bars if finite(bar["close"]) is not None),
        "symbol",
        "time",
    ).values():
        closes = sorted((bar["close"], bar["vendor"]) for bar in bars)
        if closes[-1][0] - closes[0][0] > 0.005:
            min_max_fields = zip(
                ["low_close", "low_vendor", "high_close", "high_vendor"],
                closes[0] + closes[-1],
            )
            expected.append(
                select_fields(bars[0], "symbol time", vendor_count=len(bars))
                | dict(min_max_fields)
            )
    assert_same_rows(result, expected)


@pytest.mark.plan(run=payloads.archive_raw_replies)
def test_archive_raw_replies(result, staged):
    bars_by_reply = group_rows(staged.bars, "reply_id")
    expected = [
        select_fields(
            reply,
            "reply_id vendor batch_no",
            trade_date=reply["end_date"],
            payload=json.dumps(reply["payload"]),
        )
        | {
            "type": {"1d": "daily", "1m": "minute"}.get(
                reply["period"], reply["period"]
            )
        }
        | {"bar_count": len(bars_by_reply[reply["reply_id"],])}
        for reply in staged.replies("market_replies")
        if not reply["failure"]
    ]
    assert_same_rows(
        [row | {"payload": json.dumps(json.loads(row["payload"]))} for row in result],
        expected,
    )


@pytest.mark.plan(run=payloads.replay_raw_daily)
def test_replay_raw_daily(result, staged):
    expected = [
        select_fields(
            bar,
            [*KEYED_BAR_COLUMNS, "adj_factor", "turnover_rate"],
            source=bar["vendor"],
            ingested_at=bar["fetched_at"],
        )
        for bar in get_last_by_key(staged.daily_reply_bars, "symbol", "time").values()
    ]
    assert_same_rows(result, expected)


@pytest.mark.plan(run=payloads.replay_raw_minute)
def test_replay_raw_minute(result, staged):
    bars = [
        bar | {"time": models.parse_raw_timestamp(bar["ts_raw"])}
        for bar in staged.bars
        if bar["period"] == "1m"
    ]
    expected = [
        select_fields(
            bar, KEYED_BAR_COLUMNS, source=bar["vendor"], ingested_at=bar["fetched_at"]
        )
        | {"trade_date": time.date(), "bar_minute_key": f"{time:%Y%m%d%H%M}"}
        | {
            "vwap": (
                bar["amount"] / bar["volume"]
                if all_positive(bar["volume"]) and finite(bar["amount"]) is not None
                else None
            )
        }
        for (_, time), bar in get_last_by_key(bars, "symbol", "time").items()
        if time and bar["exchange"]
    ]
    assert_same_rows(result, expected)


@pytest.mark.plan(run=payloads.route_bars_to_jsonl)
def test_route_bars_to_jsonl(result, staged):
    expected = []
    for bar in staged.bars:
        day, exchange = bar["time"], bar["exchange"]
        record = select_fields(bar, "symbol exchange", source=None) | {
            name: finite(bar[name]) for name in SYNCED_BAR_COLUMNS[3:]
        }
        if day and exchange and bar["period"] == "1d":
            partition_path = f"exchange={exchange}/year={day:%Y}/month={day:%m}"
            expected.append(
                record
                | {"dataset": "daily_bars", "folder": partition_path, "time": str(day)}
            )
        elif day and exchange and bar["period"] == "1m":
            partition_path = f"trade_date={day}/exchange={exchange}"
            expected.append(
                record
                | {
                    "dataset": "minute_bars_1m",
                    "folder": partition_path,
                    "time": bar["ts_raw"],
                }
            )
    assert_same_rows(result, expected)


@pytest.mark.plan(run=streams.stream_daily_replies)
def test_stream_daily_replies(result, staged):
    watermark = max(bar["time"] for bar in staged.daily_reply_bars)
    expected = [
        select_fields(
            group[-1],
            [*KEYED_BAR_COLUMNS, "reply_id"],
            reply_count=len(group_rows(group, "reply_id")),
            watermark=watermark,
        )
        for group in group_rows(staged.daily_reply_bars, "symbol", "time").values()
    ]
    assert_same_rows(result, expected)


@pytest.mark.plan(run=streams.stream_latest_quotes)
def test_stream_latest_quotes(result, staged):
    columns = "symbol time reply_id last_price bid_price_1 ask_price_1 bid_vol_1 ask_vol_1 volume amount stock_status"
    groups = group_rows(
        sorted(staged.timed_ticks, key=lambda tick: tick["time"]), "symbol"
    ).values()
    assert_same_rows(
        result,
        [select_fields(ticks[-1], columns, tick_count=len(ticks)) for ticks in groups],
    )


@pytest.mark.plan(run=prices.ticks_to_minute_bars)
def test_ticks_to_minute_bars(result, staged):
    ticks = [
        tick
        | {
            "minute": tick["time"]
            + (datetime.min - tick["time"]) % timedelta(minutes=1)
        }
        for tick in staged.current_ticks
        if all_positive(tick["last_price"], tick["pvolume"], tick["amount"])
    ]
    running_totals, expected = {}, []
    for (symbol, minute), group in group_rows(ticks, "symbol", "minute").items():
        tick_prices = [tick["last_price"] for tick in group]
        bar = {
            "symbol": symbol,
            "time": minute,
            "open": tick_prices[0],
            "high": max(tick_prices),
            "low": min(tick_prices),
            "close": tick_prices[-1],
        }
        for bar_field, tick_field in (("volume", "pvolume"), ("amount", "amount")):
            previous_total = running_totals.get(
                key := (symbol, minute.date(), bar_field)
            )
            running_totals[key] = max(
                [tick[tick_field] for tick in group] + [previous_total or 0]
            )
            bar[bar_field] = previous_total and running_totals[key] - previous_total
        expected.append(bar | {"tick_count": len(group)})
    assert_same_rows(result, expected)


@pytest.mark.plan(run=prices.order_book_liquidity)
def test_order_book_liquidity(result, staged):
    ticks = [
        tick | {"trade_date": tick["time"].date()} for tick in staged.current_ticks
    ]
    expected = []
    for group in group_rows(ticks, "symbol", "trade_date").values():
        two_sided = [
            tick
            for tick in group
            if all_positive(tick["ask_price_1"], tick["bid_price_1"])
        ]
        valid_quotes = [
            tick for tick in two_sided if tick["ask_price_1"] > tick["bid_price_1"]
        ]
        top_of_book = [
            (tick["ask_price_1"], tick["bid_price_1"]) for tick in valid_quotes
        ]
        bid_depths, ask_depths = (
            [
                sum(max(tick[f"{side}_vol_{level}"] or 0, 0) for level in range(1, 6))
                for tick in valid_quotes
            ]
            for side in ("bid", "ask")
        )
        expected.append(
            select_fields(
                group[0],
                "symbol trade_date",
                tick_count=len(group),
                quoted_ticks=len(valid_quotes),
            )
            | {
                "crossed_ticks": len(two_sided) - len(valid_quotes),
                "mean_bid_depth": mean(bid_depths),
                "mean_ask_depth": mean(ask_depths),
            }
            | {
                "mean_spread_bps": mean(
                    20_000 * (ask - bid) / (ask + bid) for ask, bid in top_of_book
                )
            }
            | {
                "mean_imbalance": mean(
                    (bid - ask) / (bid + ask)
                    for bid, ask in zip(bid_depths, ask_depths)
                    if bid + ask
                )
            }
        )
    assert_same_rows(result, expected)


@pytest.mark.plan(run=prices.quotes_at_bar_close)
def test_quotes_at_bar_close(result, staged):
    ticks_by_symbol = group_rows(staged.current_ticks, "symbol")
    expected = []
    for bar in staged.current_bars("minute_feed"):
        recent_ticks = [{}] + [
            tick
            for tick in ticks_by_symbol[bar["symbol"],]
            if 0 <= (bar["time"] - tick["time"]).total_seconds() <= 60
        ]
        expected.append(
            select_fields(bar, "symbol time", close=finite(bar["close"]))
            | select_fields(
                recent_ticks[-1],
                "last_price bid_price_1 ask_price_1",
                quote_time=recent_ticks[-1].get("time"),
            )
        )
    assert_same_rows(result, expected)


@pytest.mark.plan(run=securities.sector_members)
def test_sector_members(result, staged):
    expected = [
        {
            "sector_name": sector,
            "snapshot_date": day,
            "code": code,
            "mentions": count,
            "is_a_share": models.is_a_share(code),
        }
        for (sector, day), codes in staged.snapshots.items()
        for code, count in codes.items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.plan(run=securities.sector_membership_changes)
def test_sector_membership_changes(result, staged):
    expected = [
        {
            "sector_name": sector,
            "snapshot_date": day,
            "previous_date": previous_day,
            "code": code,
        }
        | {"change": "added" if code in codes else "removed"}
        for ((previous_sector, previous_day), previous_codes), (
            (sector, day),
            codes,
        ) in pairwise(staged.snapshots.items())
        if previous_sector == sector
        for code in previous_codes.keys() ^ codes.keys()
    ]
    assert_same_rows(result, expected)


@pytest.mark.plan(run=securities.sector_daily_returns)
def test_sector_daily_returns(result, staged):
    amounts = {
        (bar["symbol"], bar["time"]): bar["amount"]
        for bar in staged.current_bars("daily_feed")
    }
    expected = []
    for day in {day for _, day in amounts}:
        for sector, codes in {
            sector: codes
            for (sector, snapshot_date), codes in staged.snapshots.items()
            if snapshot_date <= day
        }.items():
            returns = {
                code: staged.returns[code][day]
                for code in codes
                if day in staged.returns.get(code, ())
            }
            weights = {
                code: amounts[code, day]
                for code in returns
                if all_positive(amounts[code, day])
            }
            if returns:
                expected.append(
                    {
                        "sector_name": sector,
                        "time": day,
                        "member_count": len(returns),
                        "mean_return": mean(returns.values()),
                    }
                    | {
                        "weighted_return": (
                            fmean([returns[code] for code in weights], weights.values())
                            if weights
                            else None
                        )
                    }
                )
    assert_same_rows(result, expected)


@pytest.mark.plan(run=research.correlated_peers)
def test_correlated_peers(result, staged):
    assert_same_rows(
        result,
        correlations.find_top_peers(staged.returns, expected_peer_sectors(staged)),
    )


@pytest.mark.plan(run=research.comovement_groups)
def test_comovement_groups(result, staged):
    assert_same_rows(
        result,
        correlations.find_connected_components(
            staged.returns, expected_peer_sectors(staged)
        ),
    )
