"""Test the plans that read ZIP and CSV files against brute-force reference implementations."""

import statistics
from collections import Counter

import pytest

from barhouse.plans import importing, research, streams, upkeep
from tests.support.compare import assert_same_rows
from tests.support.models import (
    BAR_FIELDS,
    CELLS,
    finite,
    group_rows,
    get_last_by_key,
    select_fields,
    all_positive,
    trim,
)

MINUTE_CELLS = CELLS["minute"]


def build_monthly_rows(records: list[dict], measures: list[str]) -> list[dict]:
    return [
        select_fields(
            record,
            ["symbol", "exchange", "time", *measures],
            year=f"{day:%Y}",
            month=f"{day:%m}",
        )
        for (_, day), record in get_last_by_key(records, "symbol", "time").items()
    ]


def values(record: dict, fields: list[str]) -> tuple:
    """Return the field values, with NaN normalized so that NaNs compare equal."""
    return tuple(
        "nan" if record[field] != record[field] else record[field] for field in fields
    )


def summary(rows: list[dict]) -> dict:
    volumes = [row["volume"] for row in rows if finite(row["volume"]) is not None]
    return {
        "row_count": len(rows),
        "symbol_count": len({row["symbol"] for row in rows}),
        "min_time": min(row["time"] for row in rows),
        "max_time": max(row["time"] for row in rows),
        "volume": sum(volumes) if volumes else None,
    }


@pytest.mark.parametrize(
    "dataset",
    [
        pytest.param("daily", marks=pytest.mark.plan(run=importing.parse_daily_csv)),
        pytest.param("index", marks=pytest.mark.plan(run=importing.parse_index_csv)),
        pytest.param("minute", marks=pytest.mark.plan(run=importing.parse_minute_csv)),
    ],
)
def test_parsed_records(result, staged, dataset):
    columns = {
        "path",
        "member_no",
        "record_no",
        "symbol",
        "exchange",
        "time",
        *CELLS[dataset],
    } - {"unused"}
    assert_same_rows(
        result,
        [select_fields(record, columns) for record in staged.valid_records(dataset)],
    )


@pytest.mark.plan(run=importing.profile_file_cells)
def test_cell_profile(result, staged):
    def classify_cell(text: str | None, value: float | None) -> str:
        if value is None:
            return {None: "absent", "": "empty"}.get(text, "junk")
        return "not_finite" if finite(value) is None else "finite"

    counts = Counter(
        (dataset, name, classify_cell(text, record[name]))
        for dataset in CELLS
        for file in staged.files(dataset)
        for record in file["records"] or ()
        for name, text in zip(CELLS[dataset], record["texts"])
        if record["reason"] != "width" and name != "unused"
    )
    assert_same_rows(
        result, [dict(zip(result[0], (*key, count))) for key, count in counts.items()]
    )


@pytest.mark.plan(run=importing.import_daily_zip)
def test_daily_import(result, staged):
    assert_same_rows(
        result, build_monthly_rows(staged.valid_records("daily"), CELLS["daily"])
    )


@pytest.mark.plan(run=importing.import_index_csv)
def test_index_import(result, staged):
    measures = [name for name in CELLS["index"] if name != "unused"]
    assert_same_rows(
        result, build_monthly_rows(staged.valid_records("index"), measures)
    )


@pytest.mark.plan(run=importing.import_minute_zip)
def test_minute_import(result, staged):
    bars = get_last_by_key(
        staged.valid_records("minute"), "path", "symbol", "time"
    ).values()
    assert_same_rows(
        result,
        [
            select_fields(
                bar, ["path", "symbol", "exchange", "time", "trade_date", *MINUTE_CELLS]
            )
            for bar in bars
        ],
    )


@pytest.mark.plan(run=importing.import_minute_zip_resume)
def test_resumed_minute_import(result, staged):
    imported_keys = {
        trim(row["line"]) for row in staged.rows("manifest_lines", "line_id")
    }
    expected = []
    for file in staged.files("minute"):
        action = (
            "skipped"
            if file["key"] in imported_keys
            else "failed" if file["records"] is None else "imported"
        )
        valid_records = file["valid"] if action == "imported" else []
        expected.append(
            select_fields(
                file,
                "path",
                manifest_key=file["key"],
                action=action,
                recorded=action != "failed",
            )
            | {
                "rows_parsed": len(valid_records),
                "rows_written": len(group_rows(valid_records, "symbol", "time")),
            }
            | {"part_files": len(group_rows(valid_records, "trade_date", "exchange"))}
        )
    assert_same_rows(result, expected)


@pytest.mark.plan(run=importing.reimport_changed_archives)
def test_reimport(result, staged):
    expected = []
    for (path,), files in group_rows(staged.deliveries("minute"), "path").items():
        first, last = files[0], files[-1]
        reimported = last["records"] is not None and (
            first["records"] is None or first["key"] != last["key"]
        )
        before, after = (
            get_last_by_key(file["valid"], "symbol", "time")
            for file in (first, last if reimported else first)
        )
        for (day, exchange), bars in group_rows(
            (before | after).values(), "trade_date", "exchange"
        ).items():
            keys = {(bar["symbol"], bar["time"]) for bar in bars}
            common_keys = keys & before.keys() & after.keys()
            expected.append(
                {
                    "path": path,
                    "trade_date": day,
                    "exchange": exchange,
                    "reimported": reimported,
                }
                | {
                    "rows_before": len(keys & before.keys()),
                    "rows_after": len(keys & after.keys()),
                }
                | {
                    "rows_changed": sum(
                        values(before[k], MINUTE_CELLS)
                        != values(after[k], MINUTE_CELLS)
                        for k in common_keys
                    )
                }
            )
    assert_same_rows(result, expected)


@pytest.mark.plan(run=streams.stream_minute_archives)
def test_streamed_archives(result, staged):
    readable_files = [
        file for file in staged.deliveries("minute") if file["records"] is not None
    ]
    records = [
        record
        for file in get_last_by_key(readable_files, "path").values()
        for record in file["valid"]
    ]
    group_keys = ["path", "trade_date", "exchange", "file_id"]
    groups = group_rows(
        get_last_by_key(records, "path", "symbol", "time").values(), *group_keys
    ).values()
    assert_same_rows(
        result, [select_fields(bars[0], group_keys) | summary(bars) for bars in groups]
    )


@pytest.mark.plan(run=upkeep.compact_minute_partitions)
def test_compacted_partitions(result, staged):
    rows = [
        row | {"trade_date": row["time"].date(), "load": row["ingested_at"].date()}
        for row in staged.placeable("minute_feed")
    ]
    expected = [
        select_fields(
            bars[0],
            "trade_date exchange",
            files_before=len(group_rows(bars, "source", "load")),
            files_after=1,
        )
        | summary(bars)
        for bars in group_rows(rows, "trade_date", "exchange").values()
    ]
    assert_same_rows(result, expected)


@pytest.mark.plan(run=importing.merge_overlapping_archives)
def test_overlapping_archives(result, staged):
    candidates = get_last_by_key(
        staged.valid_records("minute"), "file_id", "symbol", "time"
    )
    expected = [
        select_fields(
            group[-1],
            ["symbol", "exchange", "time", "path", *MINUTE_CELLS],
            archive_count=len(group),
        )
        | {
            "conflicting": len(
                {values(candidate, BAR_FIELDS[:5]) for candidate in group}
            )
            > 1
        }
        for group in group_rows(
            (candidates[key] for key in sorted(candidates)), "symbol", "time"
        ).values()
    ]
    assert_same_rows(result, expected)


@pytest.mark.plan(run=importing.quarantine_csv_records)
def test_quarantine(result, staged):
    columns = "dataset path member_no record_no reason cell_count time_cell"
    expected = []
    for dataset in CELLS:
        for file in staged.files(dataset):
            archive_errors = [
                select_fields(
                    file,
                    "path",
                    dataset=dataset,
                    member_no=0,
                    record_no=0,
                    reason="archive",
                )
            ]
            records = archive_errors if file["records"] is None else file["records"]
            expected += [
                select_fields(record, columns, symbol_cell=record.get("symbol"))
                for record in records
                if record["reason"]
            ]
    assert_same_rows(result, expected)


@pytest.mark.plan(run=importing.ingest_run_stats)
def test_import_counts(result, staged):
    count_columns = [
        "files",
        "unreadable_files",
        "records",
        "rows_parsed",
        "rows_written",
    ]
    rows = []
    for dataset in CELLS:
        latest_records = get_last_by_key(
            staged.valid_records(dataset),
            "symbol",
            "time",
            "path" if dataset == "minute" else "dataset",
        )
        latest_by_path = group_rows(latest_records.values(), "path")
        for file in staged.files(dataset):
            counts = (
                1,
                file["records"] is None,
                len(file["records"] or ()),
                len(file["valid"]),
                len(latest_by_path[file["path"],]),
            )
            rows.append(
                select_fields(file, "path", level="file", dataset=dataset)
                | dict(zip(count_columns, map(int, counts)))
            )
    totals = [
        {"level": level, "dataset": key[0] if key else None, "path": None}
        | {column: sum(row[column] for row in group) for column in count_columns}
        for level, group_keys in (("dataset", ["dataset"]), ("total", []))
        for key, group in group_rows(rows, *group_keys).items()
    ]
    assert_same_rows(result, rows + totals)


@pytest.mark.plan(run=upkeep.unify_daily_bars)
def test_unified_daily_bars(result, staged):
    candidates = [bar | {"feed": "staged"} for bar in staged.current_bars("daily_feed")]
    candidates += [
        r
        | {
            "feed": "archive",
            "amount": r["turnover"],
            "adj_factor": r["factor"],
            "pre_close": r["prev_close"],
        }
        for r in staged.valid_records("daily")
    ]
    candidates += [
        bar | {"feed": "reply", "is_paused": None} for bar in staged.daily_reply_bars
    ]
    columns = [
        "symbol",
        "exchange",
        "time",
        *BAR_FIELDS,
        "pre_close",
        "adj_factor",
        "turnover_rate",
        "feed",
    ]
    expected = [
        select_fields(group[-1], columns, feed_count=len(group_rows(group, "feed")))
        | {
            "suspended": (
                None if group[-1]["is_paused"] is None else group[-1]["is_paused"] == 1
            )
        }
        for group in group_rows(candidates, "symbol", "time").values()
    ]
    assert_same_rows(result, expected)


@pytest.mark.plan(run=research.beta_to_index)
def test_beta(result, staged):
    index_returns = {
        day: bar["close"] / bar["prev_close"] - 1
        for (symbol, day), bar in get_last_by_key(
            staged.valid_records("index"), "symbol", "time"
        ).items()
        if symbol == "000777.SH" and all_positive(bar["close"], bar["prev_close"])
    }
    expected = []
    for symbol, returns in staged.returns.items():
        x, y = (
            [series[day] for day in returns if day in index_returns]
            for series in (index_returns, returns)
        )
        if len(x) >= 20 and all(len(set(sample)) > 1 for sample in (x, y)):
            beta, alpha = statistics.linear_regression(x, y)
            expected.append(
                {
                    "symbol": symbol,
                    "days": len(x),
                    "beta": beta,
                    "alpha": alpha,
                    "correlation": statistics.correlation(x, y),
                }
            )
    assert_same_rows(result, expected)
