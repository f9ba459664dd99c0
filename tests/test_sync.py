"""Tests for the daily sync, the HTTP client and the raw layer. All tokens, hosts and response bodies are synthetic."""

import io
import json
import urllib.error
import urllib.request
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from barhouse.errors import EmptyInputError, ServiceError
from barhouse.functions.times import EXCHANGE_ZONE
from barhouse.jobs.backfill import backfill_daily
from barhouse.jobs.derived_tables import upsert_instruments
from barhouse.jobs.feed_merge import publish_feed
from barhouse.jobs.jsonl_export import export_bars_to_jsonl
from barhouse.jobs.replay import replay_daily, replay_minutes
from barhouse.jobs.sync import SyncReport, sync_daily
from barhouse.lake.distribution import Written
from barhouse.lake.layouts import (
    DAILY_BARS,
    DAILY_JSONL,
    FAILED_REPLIES,
    INGESTION_LOG,
    MINUTE_BARS,
    WATERMARKS,
)
from barhouse.lake.raw import RawReplies
from barhouse.lake.state import DAILY_WATERMARK, Watermark
from barhouse.sources import market_bars
from barhouse.sources.service import MARKET_PATH, HttpService, RecordedService
from tests.support.build import make_bar, list_data_files, make_df, reply
from tests.support.compare import collect_tuples

A, B = "600000.SH", "000001.SZ"
HOST = "https://market-data.invalid"


def bars(*times: str, close: float = 1) -> list[dict]:
    return [{"time": time, "close": close} for time in times]


def recorded(spark, *replies: dict, listed=(A, "900901.SH")) -> RecordedService:
    sectors_df = make_df(
        spark, "sector_replies", [reply(1, list(listed), sector_name="沪深A股")]
    )
    return RecordedService(make_df(spark, "market_replies", list(replies)), sectors_df)


def make_echo_service(broken_from: str = "9999") -> HttpService:
    """Build a stub service that lists three A-shares and echoes each request with one end-date bar per symbol."""

    def transport(request, timeout):
        payload = json.loads(request.data)
        if payload == {"sector_name": "沪深A股"}:
            return (
                200,
                json.dumps({"stock_list": [A, B, "300001.SZ", "900901.SH"]}).encode(),
            )
        data = {
            symbol: [{"time": payload["end_date"], "close": 1}]
            for symbol in payload["stock_codes"]
        }
        return 503 if payload["start_date"] >= broken_from else 200, json.dumps(
            {"data": data, "asked": payload}
        ).encode()

    return HttpService(HOST, transport=transport)


@pytest.mark.parametrize(
    "arguments",
    [
        {"start_date": "2024-1-2"},
        {"end_date": "20240230"},
        {"start_date": "2024-W01-2"},
        {"chunk_size": 0},
        {"concurrency": 0},
    ],
)
def test_sync_rejects_invalid_arguments(spark, lake, arguments):
    with pytest.raises(ValueError):
        sync_daily(
            spark,
            recorded(spark),
            lake.root,
            **{"start_date": "20240101", "end_date": "20240131"} | arguments,
        )


def test_sync_rejects_empty_symbol_universe(spark, lake, tmp_path):
    (tmp_path / "symbols.txt").write_text("# nothing yet\n\n")
    for symbol_file in (None, str(tmp_path / "symbols.txt")):
        with pytest.raises(EmptyInputError):
            sync_daily(
                spark,
                recorded(spark, listed=["900901.SH"]),
                lake.root,
                "20240101",
                "20240131",
                symbol_file=symbol_file,
            )


def test_sync_drops_unrequested_bars_and_reports_failures(spark, lake):
    valid_reply = reply(
        1, {A: bars("20240101", "20240102", "20240201"), "900901.SH": bars("20240102")}
    )
    service = recorded(
        spark, valid_reply, reply(2, "{"), reply(3, {A: bars("20240103")}, status=500)
    )
    assert sync_daily(
        spark, service, lake.root, "2024-01-02", "2024-01-31"
    ) == SyncReport(Written(1, 1), failed_replies=2)
    assert collect_tuples(lake.table(DAILY_BARS).read(), "symbol", "time") == [
        (A, date(2024, 1, 2))
    ]
    assert collect_tuples(lake.table(FAILED_REPLIES).read(), "reply_id", "failure") == [
        (2, "bad_json"),
        (3, "http_error"),
    ]


def test_incremental_sync_preserves_existing_rows_in_month_partition(spark, lake):
    def run_sync(end_date: str, close: float) -> SyncReport:
        service = recorded(
            spark, reply(1, {A: bars("20240115", "20240116", close=close)})
        )
        return sync_daily(
            spark, service, lake.root, "20240101", end_date, incremental=True
        )

    run_sync("20240115", close=1)
    run_sync("20240131", close=2)
    assert collect_tuples(lake.table(DAILY_BARS).read(), "day(time)", "close") == [
        (15, 1.0),
        (16, 2.0),
    ]
    assert Path(lake.location(DAILY_WATERMARK)).read_text() == "20240131\n"
    files_before = list_data_files(lake.root)
    assert run_sync("20240131", close=3) == SyncReport()
    assert list_data_files(lake.root) == files_before


def test_backfill_inserts_only_missing_days_and_retries_only_remaining_gaps(
    spark, lake
):
    days = [date(2024, 1, 29) + timedelta(offset) for offset in range(5)]
    feed_rows = [make_bar(1, B, day) for day in days] + [make_bar(2, A, days[1], None)]
    publish_feed(make_df(spark, "daily_feed", feed_rows), lake, DAILY_BARS)
    upsert_instruments(
        make_df(spark, "instruments", [{"seq": 1, "symbol": A, "asset_type": "stock"}]),
        lake,
    )
    bars_by_symbol = {A: bars(*map(str, days), close=7), B: bars("20240129", close=7)}
    february_failure = {
        "start_date": days[3],
        "end_date": days[3],
        "stock_codes": [A],
        "status": 500,
    }
    service = Mock(
        wraps=recorded(
            spark,
            reply(1, bars_by_symbol, stock_codes=[A, B]),
            reply(2, bars_by_symbol, **february_failure),
        )
    )

    report = backfill_daily(spark, service, lake.root)
    assert (report.written, report.failed_replies) == (Written(2, 1), 1)
    assert collect_tuples(
        report.days, "time", "day(gap_start)", "outcome", "gap_closed"
    ) == [
        (days[0], 29, "filled", True),
        (days[2], 31, "filled", False),
        (days[3], 31, "failed", False),
        (days[4], 31, "unanswered", False),
    ]
    january_rows = collect_tuples(
        lake.table(DAILY_BARS).read().filter("month = '01'"), "symbol", "time", "close"
    )
    assert [close for *_, close in january_rows] == [10, 10, 10, 7, None, 7]
    assert collect_tuples(
        lake.table(WATERMARKS).read().filter("symbol IS NULL"), "date(last_time)"
    ) == [(days[4],)]

    files_before = list_data_files(lake.root)
    assert backfill_daily(spark, service, lake.root).written == Written()
    assert collect_tuples(
        service.fetch_bars.call_args.args[0], "start_date", "end_date"
    ) == [(days[3], days[4])]
    assert list_data_files(lake.root) == files_before and any(
        name.startswith("raw/") for name in files_before
    )


def test_recorded_replies_are_parsed_once_across_commits(spark, lake, monkeypatch):
    monkeypatch.setattr(
        market_bars,
        "open_bar_replies",
        parse_spy := Mock(wraps=market_bars.open_bar_replies),
    )
    service = recorded(
        spark, reply(1, {A: bars("20240131", "20240201")}), reply(2, "{")
    )
    assert sync_daily(spark, service, lake.root, "20240101", "20240229") == SyncReport(
        Written(2, 2), 1
    )
    assert parse_spy.call_count == 1
    log_entries = collect_tuples(
        lake.table(INGESTION_LOG).read(),
        "load_no",
        "status",
        "row_count",
        "month(watermark)",
    )
    assert log_entries == [(1, "failed", 0, None), (1, "ok", 1, 1), (2, "ok", 1, 2)]


def test_watermark_is_capped_at_current_date(spark, lake):
    today = datetime.now(EXCHANGE_ZONE).date()
    sync_daily(
        spark,
        recorded(spark),
        lake.root,
        today,
        date(today.year + 2, 1, 1),
        incremental=True,
        months_per_commit=99,
    )
    assert (Watermark(spark, lake.location(DAILY_WATERMARK)).read() - today).days in (
        0,
        1,
    )


def test_watermark_file_parsing_and_atomic_updates(spark, tmp_path):
    watermark_path = tmp_path / "mark.txt"
    watermark = Watermark(spark, str(watermark_path))
    assert watermark.read() is None
    for day in (date(2024, 2, 1), date(2024, 1, 1)):
        watermark.advance_to(day)
    assert watermark.read() == date(2024, 2, 1)
    with watermark_path.open() as old_version:
        watermark.advance_to(date(2024, 2, 2))
        assert (old_version.read(), watermark_path.read_text()) == (
            "20240201\n",
            "20240202\n",
        )
    watermark_path.write_text(" \n")
    assert watermark.read() is None
    watermark_path.write_text("2024-03-05\r\n")
    assert watermark.read() == date(2024, 3, 5)
    watermark_path.write_text("202403")
    with pytest.raises(ValueError):
        watermark.read()


def test_live_sync_stops_on_first_http_error_and_preserves_committed_months(
    spark, lake
):
    with pytest.raises(ServiceError, match="HTTP 503"):
        options = {
            "chunk_size": 2,
            "concurrency": 2,
            "incremental": True,
            "keep_raw": True,
        }
        sync_daily(
            spark,
            make_echo_service(broken_from="20240201"),
            lake.root,
            "20240110",
            "20240327",
            **options,
        )
    assert Watermark(spark, lake.location(DAILY_WATERMARK)).read() == date(2024, 1, 31)
    assert collect_tuples(lake.table(DAILY_BARS).read(), "symbol", "day(time)") == [
        (B, 31),
        ("300001.SZ", 31),
        (A, 31),
    ]

    window = {"start_date": "20240110", "end_date": "20240131", "period": "1d"}
    flags = {"adjust_type": "none", "fill_data": True, "disable_download": True}
    raw_rows = collect_tuples(
        RawReplies(spark, lake.location("raw")).read(), "batch_no", "body"
    )
    assert [json.loads(body)["asked"] for _, body in raw_rows] == [
        {"stock_codes": symbols} | window | flags for symbols in ([B, "300001.SZ"], [A])
    ]


def test_requests_are_sent_once_with_configured_concurrency(spark, tmp_path):
    request_log = tmp_path / "calls"

    def transport(request, timeout):
        with request_log.open("a") as log_file:
            log_file.write(f"{request.get_method()} {request.selector}\n")
        return 200, b""

    service = HttpService(HOST, transport=transport)
    replies_df = service.fetch_sectors(
        spark.range(20).selectExpr("string(id) AS sector_name"), concurrency=3
    )
    assert replies_df.rdd.getNumPartitions() == 3
    assert replies_df.select("reply_id").distinct().count() == replies_df.count() == 20
    assert service.fetch_sector_list(spark).count() == 1
    assert request_log.read_text().splitlines() == ["POST /api/v1/data/sector"] * 20 + [
        "GET /api/v1/data/sectors"
    ]


def test_http_error_does_not_trigger_task_retries_or_duplicate_requests(
    spark, tmp_path
):
    request_log = tmp_path / "calls"

    def transport(request, timeout):
        with request_log.open("a") as log_file:
            log_file.write(f"{request.data}\n")
        return 500 if len(request_log.read_text().splitlines()) == 2 else 200, b""

    service = HttpService(HOST, transport=transport)
    sectors_df = spark.range(4).selectExpr("string(id) AS sector_name")
    # A task failure would raise a Spark exception instead, after exhausting the cluster's task retries.
    with pytest.raises(ServiceError, match="HTTP 500"):
        service.fetch_sectors(sectors_df, concurrency=1)
    assert (
        len(set(request_log.read_text().splitlines()))
        == len(request_log.read_text().splitlines())
        == 2
    )
    with pytest.raises(ValueError, match="concurrency"):
        service.fetch_sectors(sectors_df, concurrency=1001)


@pytest.mark.parametrize(
    "token, header", [(None, None), ("abc", "Bearer abc"), ("bearer abc", "bearer abc")]
)
def test_requests_include_auth_token_and_timeout(token, header):
    calls = []
    service = HttpService(
        HOST + "/", token, transport=lambda *args: calls.append(args) or (200, b"{}")
    )
    assert service.call(MARKET_PATH, "{}") == (200, "{}")
    ((request, timeout),) = calls
    assert (request.full_url, timeout, request.get_header("Authorization")) == (
        HOST + MARKET_PATH,
        30,
        header,
    )
    assert (
        request.get_header("Content-type")
        == request.get_header("Accept")
        == "application/json"
    )
    assert "abc" not in repr(service).partition("transport")[0]


@pytest.mark.parametrize(
    "trouble, message",
    [
        (TimeoutError("timed out"), "no answer"),
        (urllib.error.HTTPError(HOST, 429, "", None, io.BytesIO(b"wait")), "HTTP 429"),
    ],
)
def test_network_failure_raises_service_error(monkeypatch, trouble, message):
    def failing_urlopen(request, timeout):
        raise trouble

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    with pytest.raises(ServiceError, match=message):
        HttpService(HOST).call(MARKET_PATH, "{}")


def test_invalid_json_body_raises_service_error():
    with pytest.raises(ServiceError, match="invalid JSON"):
        HttpService(HOST, transport=lambda *_: (200, b"<html>")).call(MARKET_PATH, "{}")


def test_raw_landing_is_idempotent_and_replay_supports_filters(spark, lake):
    raw_store = RawReplies(spark, lake.location("raw"))
    replies = [
        reply(1, {A: bars("20240102")}),
        reply(2, None),
        reply(3, "{"),
        reply(4, {B: bars("20240102")}, vendor="b"),
    ]
    raw_store.land(make_df(spark, "market_replies", replies[:3]))
    raw_store.land(make_df(spark, "market_replies", replies))
    assert collect_tuples(raw_store.read(), "reply_id", "body = 'null'") == [
        (1, False),
        (2, True),
        (4, False),
    ]
    assert (
        raw_store.read(first_date=date(2024, 2, 1)).isEmpty()
        and raw_store.read(last_date=date(2024, 1, 30)).isEmpty()
    )
    assert any(
        name.startswith("raw/vendor=b/type=daily/trade_date=2024-01-31/")
        for name in list_data_files(lake.root)
    )

    assert replay_daily(spark, lake.location("raw"), lake.root, vendor="b") == Written(
        1, 1
    )
    replay_daily(spark, lake.location("raw"), lake.root)
    assert collect_tuples(lake.table(DAILY_BARS).read(), "symbol", "source") == [
        (B, "b"),
        (A, "vendor_a"),
    ]


def test_minute_replay_deduplicates_across_timestamp_formats_and_counts_invalid_timestamps(
    spark, lake
):
    input_bars = bars("2024-01-02 09:31:00", "soon", "20240102") + bars(
        "1704159060000", close=2
    )
    RawReplies(spark, lake.location("raw")).land(
        make_df(spark, "market_replies", [reply(1, {A: input_bars}, period="1m")])
    )
    assert replay_minutes(spark, lake.location("raw"), lake.root).bars_without_time == 2
    assert collect_tuples(
        lake.table(MINUTE_BARS).read(), "bar_minute_key", "close"
    ) == [("202401020931", 2.0)]


def test_jsonl_export_appends_records_with_explicit_nulls(spark, lake):
    for _ in range(2):
        export_bars_to_jsonl(
            make_df(
                spark,
                "market_replies",
                [reply(1, {A: [{"time": "20240102", "close": "inf"}]})],
            ),
            lake,
        )
    output_dir = lake.table(DAILY_JSONL).location
    records = [
        json.loads(Path(output_dir, name).read_text())
        for name in list_data_files(output_dir)
    ]
    null_fields = dict.fromkeys(
        "open high low close volume amount settle open_interest source".split()
    )
    assert records == [{"symbol": A, "time": "2024-01-02"} | null_fields] * 2
