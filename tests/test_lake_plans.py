"""Compare multi-load lake plans and the backtest with brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import date, datetime, time
from itertools import groupby
from statistics import fmean

import pytest

from barhouse.plans import maintenance, research, streams, syncing, upkeep
from tests.support import models
from tests.support.compare import assert_same_rows
from tests.support.models import (
    BAR_FIELDS,
    group_rows,
    get_last_by_key,
    select_fields,
    all_positive,
)

_FILE_KIND_BY_TABLE = {
    "daily_bars": "daily",
    "index_daily_bars": "index",
    "minute_bars_1m": "minute",
}


def _covers_symbol_and_day(reply: dict, symbol: str, day: date) -> bool:
    is_requested = (
        reply["start_date"] <= day <= reply["end_date"]
        and symbol in reply["stock_codes"]
    )
    return reply["period"] == "1d" and is_requested


@pytest.mark.plan(run=syncing.backfill_daily)
def test_backfill(result, staged):
    existing_bars = get_last_by_key(staged.current_bars("daily_feed"), "symbol", "time")
    calendar = sorted({day for _, day in existing_bars})
    replies = staged.replies("backfill_replies")
    backfilled_bars = get_last_by_key(
        (
            bar
            for bar in staged.backfill_bars
            if _covers_symbol_and_day(bar, bar["symbol"], bar["time"])
        ),
        "symbol",
        "time",
    )
    records = sorted(
        staged.rows("instruments", "seq"),
        key=lambda record: record["updated_at"] or datetime.min,
    )
    expected = []
    for (symbol,), record in get_last_by_key(records, "symbol").items():
        if symbol is None or record["asset_type"] != "stock":
            continue
        list_date, delist_date = (
            record["list_date"] or date.min,
            record["delist_date"] or date.max,
        )
        runs = groupby(
            (day for day in calendar if list_date <= day < delist_date),
            lambda day: (symbol, day) in existing_bars,
        )
        for gap in (list(days) for has_bar, days in runs if not has_bar):
            for day in gap:
                failures = [
                    reply["failure"]
                    for reply in replies
                    if _covers_symbol_and_day(reply, symbol, day)
                ]
                outcome = (
                    "empty"
                    if None in failures
                    else "failed" if failures else "unanswered"
                )
                bar = backfilled_bars.get((symbol, day))
                expected.append(
                    select_fields(
                        bar or defaultdict(type(None)),
                        ["reply_id", *BAR_FIELDS],
                        symbol=symbol,
                        time=day,
                        gap_start=gap[0],
                    )
                    | {
                        "outcome": "filled" if bar else outcome,
                        "gap_closed": all((symbol, d) in backfilled_bars for d in gap),
                    }
                )
    assert {"filled", "empty", "unanswered"} <= {row["outcome"] for row in expected}
    assert_same_rows(result, expected)


@pytest.mark.plan(run=upkeep.resolve_vendor_bars)
def test_vendor_conflicts_are_resolved_by_vote(result, staged):
    expected = []
    for bars in group_rows(
        staged.daily_reply_bars + staged.backfill_bars, "symbol", "time"
    ).values():
        candidates = list(get_last_by_key(bars, "vendor").values())
        votes = Counter(
            candidate["close"]
            for candidate in candidates
            if all_positive(candidate["close"])
        )
        winner = min(
            candidates,
            key=lambda candidate: (
                -votes[candidate["close"]],
                candidate["vendor"].encode(),
            ),
        )
        support = votes[winner["close"]]
        expected.append(
            select_fields(
                winner,
                ["symbol", "time", "reply_id", *BAR_FIELDS],
                source=winner["vendor"],
                support=support,
            )
            | {
                "vendor_count": len(candidates),
                "disputed": len(candidates) > max(support, 1),
            }
            | {"overruled": bars[-1]["vendor"] != winner["vendor"]}
        )
    assert_same_rows(result, expected)


@pytest.mark.plan(run=upkeep.build_logged_lake)
def test_lake_build_logs_partition_stats_per_load(result, staged):
    loads = [
        (table, staged.valid_records(dataset))
        for table, dataset in _FILE_KIND_BY_TABLE.items()
    ]
    stored_keys, expected = defaultdict(set), []
    for load_no, (table, bars) in enumerate(
        [*loads, ("daily_bars", staged.daily_reply_bars)], 1
    ):
        partitions = defaultdict(set)
        for bar in bars:
            bar_time, exchange = bar["time"], models.exchange(bar["symbol"])
            if isinstance(bar_time, datetime):
                partitions[f"trade_date={bar_time:%Y-%m-%d}/exchange={exchange}"].add(
                    (bar["symbol"], bar_time)
                )
            else:
                bar_time = datetime.combine(bar_time, time.min)
                partitions[
                    f"exchange={exchange}/year={bar_time:%Y}/month={bar_time:%m}"
                ].add((bar["symbol"], bar_time))
        keys_before, stored_keys[table] = stored_keys[table], stored_keys[table].union(
            *partitions.values()
        )
        for partition, keys in partitions.items():
            times = [bar_time for _, bar_time in keys]
            expected.append(
                {
                    "load_no": load_no,
                    "table_name": table,
                    "partition_key": partition,
                    "row_count": len(keys),
                }
                | {
                    "new_rows": len(keys - keys_before),
                    "min_time": min(times),
                    "max_time": max(times),
                }
                | {"watermark": max(bar_time for _, bar_time in stored_keys[table])}
            )
    assert_same_rows(result, expected)


@pytest.mark.plan(run=upkeep.consolidate_minute_lake)
def test_consolidated_minute_bars(result, staged):
    files = sorted(staged.files("minute"), key=lambda file: file["file_id"])
    bars = [
        record
        | {"amount": record["turnover"], "feed": "archive", "origin": file["path"]}
        for file in files
        for record in file["valid"]
    ]
    bars += [
        bar | {"time": bar_time, "feed": "reply", "origin": bar["vendor"]}
        for bar in staged.bars
        if bar["period"] == "1m"
        and bar["exchange"]
        and (bar_time := models.parse_raw_timestamp(bar["ts_raw"]))
    ]
    bars += [
        bar | {"feed": "staged", "origin": bar["source"]}
        for bar in staged.current_bars("minute_feed")
    ]
    expected = [
        select_fields(
            candidates[-1],
            ["symbol", "time", *BAR_FIELDS, "feed", "origin"],
            exchange=models.exchange(symbol),
        )
        | {
            "trade_date": bar_time.date(),
            "feed_count": len({candidate["feed"] for candidate in candidates}),
        }
        for (symbol, bar_time), candidates in group_rows(bars, "symbol", "time").items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.plan(run=maintenance.maintain_minute_history)
def test_history_log(result, staged):
    deliveries = staged.deliveries("minute")
    files_by_path = {}
    imported_keys = set()
    history = {}
    expected = []
    for run_no, cutoff_ms in enumerate(
        [1_709_740_800_000, 1_710_000_000_000, 2**63], 1
    ):
        for (path,), file in models.get_last_by_key(
            [file for file in deliveries if file["mtime_ms"] < cutoff_ms], "path"
        ).items():
            if file["records"] is not None and file["key"] not in imported_keys:
                files_by_path[path] = file
                imported_keys.add(file["key"])
        previous_history, history = history, {}
        for record in (
            r
            for file in sorted(files_by_path.values(), key=lambda file: file["file_id"])
            for r in file["valid"]
        ):
            measures = [
                "0" if record[name] == 0 else repr(record[name])
                for name in models.CELLS["minute"]
            ]
            partition = history.setdefault(
                (record["trade_date"], record["exchange"]), {}
            )
            partition[record["symbol"], record["time"]] = measures
        for day, exchange in previous_history.keys() | history.keys():
            old, new = previous_history.get((day, exchange), {}), history.get(
                (day, exchange), {}
            )
            if old != new:
                expected.append(
                    {
                        "run_no": run_no,
                        "trade_date": day,
                        "exchange": exchange,
                        "stored_rows": len(new),
                        "files": 1,
                    }
                    | {"added": len(new.keys() - old), "removed": len(old.keys() - new)}
                    | {
                        "replaced": sum(
                            old[key] != new[key] for key in old.keys() & new
                        )
                    }
                )
    assert_same_rows(result, expected)
    assert all(
        any(row[name] for row in expected) for name in ("added", "replaced", "removed")
    )


@pytest.mark.plan(run=maintenance.query_event_days)
def test_event_days(result, staged):
    index_bars = models.get_last_by_key(
        [bar for bar in staged.valid_records("index") if bar["symbol"] == "000777.SH"],
        "time",
    )
    index_returns = [
        {
            "day": day,
            "week": day.isocalendar()[:2],
            "move": bar["close"] / bar["prev_close"] - 1,
        }
        for (day,), bar in sorted(index_bars.items())
        if all_positive(bar["close"], bar["prev_close"])
    ]
    events = (
        max(week, key=lambda row: abs(row["move"]))
        for week in group_rows(index_returns, "week").values()
    )
    return_by_day = {event["day"]: event["move"] for event in events}
    records = sorted(
        staged.rows("instruments", "seq"),
        key=lambda record: record["updated_at"] or datetime.min,
    )
    boards = {record["symbol"]: record["board"] for record in records}
    bars = [
        bar
        | {
            "board": (
                "unknown"
                if boards.get(bar["symbol"]) is None
                else boards[bar["symbol"]]
            )
        }
        for bar in staged.current_bars("minute_feed")
        if bar["time"].date() in return_by_day
        and not (time_of_day := bar["time"].time()).second
        and not time_of_day.microsecond
        if time(9, 30) < time_of_day <= time(11, 30)
        or time(13) < time_of_day <= time(15)
    ]
    expected = []
    for (board, bar_time), group in group_rows(bars, "board", "time").items():
        changes = [
            bar["close"] - bar["open"]
            for bar in group
            if all_positive(bar["close"], bar["open"])
        ]
        amounts = [
            bar["amount"] for bar in group if models.finite(bar["amount"]) is not None
        ]
        expected.append(
            {
                "board": board,
                "time": bar_time,
                "index_move": return_by_day[bar_time.date()],
                "bar_count": len(group),
            }
            | {
                "rising": sum(change > 0 for change in changes),
                "falling": sum(change < 0 for change in changes),
            }
            | {"amount": sum(amounts) if amounts else None}
        )
    assert_same_rows(result, expected)


@pytest.mark.plan(run=streams.stream_close_of_day)
def test_days_are_published_after_market_close(result, staged):
    max_ingested_at = max(
        row["ingested_at"] for row in staged.rows("minute_feed", "seq")
    )
    expected = []
    rows = [
        row | {"trade_date": row["time"].date()}
        for row in staged.placeable("minute_feed")
    ]
    for (day, exchange), group in group_rows(rows, "trade_date", "exchange").items():
        cutoff, bars = (
            datetime.combine(day, time(15, 30)),
            group_rows(group, "symbol", "time").values(),
        )
        late_flags = [
            {row["ingested_at"] >= cutoff for row in versions} for versions in bars
        ]
        published = [
            versions[-1]["volume"] for versions in bars if max_ingested_at >= cutoff
        ]
        volumes = [volume for volume in published if models.finite(volume) is not None]
        expected.append(
            {
                "trade_date": day,
                "exchange": exchange,
                "closed": max_ingested_at >= cutoff,
                "published_bars": len(published),
            }
            | {
                "timely_bars": late_flags.count({False}),
                "late_bars": late_flags.count({True}),
            }
            | {
                "revised_bars": late_flags.count({False, True}),
                "volume": sum(volumes) if volumes else None,
            }
        )
    for row in result:
        is_on_time = row["late_bars"] + row["revised_bars"] == 0
        assert row.pop("writes") in (
            [0] if not row["closed"] else [1] if is_on_time else [1, 2, 3]
        )
    assert_same_rows(result, expected)


@pytest.mark.plan(run=research.backtest_trend_portfolio)
def test_backtest(result, staged):
    bars = staged.current_bars("daily_feed")
    bars = [
        bar
        for bar in bars
        if all_positive(bar["close"], bar["adj_factor"]) and bar["is_paused"] != 1
    ]
    equity = {bar["symbol"]: 1.0 for bar in bars}
    prices = defaultdict(list)
    holdings = set()
    expected = []
    for (day,), day_bars in sorted(group_rows(bars, "time").items()):
        orders = dict.fromkeys(["buys", "sells", "blocked"], 0)
        for bar in day_bars:
            symbol = bar["symbol"]
            history = prices[bar["symbol"]]
            price = bar["close"] * bar["adj_factor"]
            equity[symbol] *= price / history[-1] if symbol in holdings else 1
            should_hold = len(history) >= 20 and fmean(history[-5:]) > 1.000001 * fmean(
                history[-20:]
            )
            limit = bar["high_limit" if should_hold else "low_limit"]
            if (
                should_hold != (symbol in holdings)
                and limit is not None
                and abs(bar["close"] - limit) <= 0.005
            ):
                orders["blocked"] += 1
            elif should_hold != (symbol in holdings):
                orders["buys" if should_hold else "sells"] += 1
                holdings ^= {symbol}
                equity[symbol] *= 0.999
            history.append(price)
        expected.append(
            {"time": day, "holdings": len(holdings), "equity": fmean(equity.values())}
            | orders
        )
    assert_same_rows(result, expected)
