"""Test failure handling and recovery of live fetches, using a fake host and synthetic responses."""

import json
import time
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from barhouse.errors import ServiceError
from barhouse.jobs import request_ledger
from barhouse.jobs.backfill import backfill_daily
from barhouse.jobs.derived_tables import upsert_instruments
from barhouse.jobs.feed_merge import upsert_feed
from barhouse.jobs.reply_loads import get_raw_layer
from barhouse.jobs.request_ledger import ledgered
from barhouse.jobs.sync import sync_daily
from barhouse.jobs.sync_planning import plan_requests
from barhouse.lake.layouts import DAILY_BARS, FAILED_REPLIES, RAW_INDEX, SENT_REQUESTS
from barhouse.lake.raw import RawReplies
from barhouse.lake.state import DAILY_WATERMARK, Watermark
from barhouse.lake.table import Table
from barhouse.sources.service import HttpService
from barhouse.workspace import checkpointed
from tests.support.build import make_bar, list_data_files, make_df, reply
from tests.support.compare import collect_tuples

JANUARY = date(2024, 1, 1), date(2024, 1, 31)


def service(
    call_log: Path, broken: str = "", answer: tuple = (500, b"down"), seconds: float = 0
) -> HttpService:
    """Build a stub service that logs each request's first symbol to ``call_log``.

    If that symbol is ``broken``, the request fails immediately with ``answer``. Other requests return one bar per
    symbol after a delay of ``seconds``.
    """

    def transport(request, timeout):
        request_body = json.loads(request.data)
        with call_log.open("a") as log_file:
            log_file.write(request_body["stock_codes"][0] + "\n")
        if request_body["stock_codes"][0] == broken:
            return answer
        time.sleep(seconds)
        return (
            200,
            json.dumps(
                {
                    code: [{"time": request_body["end_date"]}]
                    for code in request_body["stock_codes"]
                }
            ).encode(),
        )

    return HttpService("https://market-data.invalid", transport=transport)


def make_requests(spark, count: int, window: tuple[date, date] = JANUARY):
    universe_df = spark.range(1, count + 1).selectExpr(
        "id AS position", "id || '.SH' AS symbol"
    )
    return plan_requests(universe_df, *window, chunk_size=1)


@pytest.fixture
def repeated_tasks(monkeypatch) -> None:
    """Simulate executor loss by running every fetch task twice and keeping only the second output."""

    def run_twice(df):
        checkpointed(df)
        return checkpointed(df)

    monkeypatch.setattr("barhouse.sources.service.checkpointed", run_twice)


def test_task_retries_do_not_resend_requests(spark, tmp_path, repeated_tasks):
    call_log = tmp_path / "calls"
    replies_df = service(call_log, broken="2.SH").fetch_bars(
        make_requests(spark, 4), concurrency=2, stop_at_failure=False
    )
    assert collect_tuples(replies_df, "batch_no", "status") == [
        (1, 200),
        (2, 500),
        (3, 200),
        (4, 200),
    ]
    assert sorted(call_log.read_text().split()) == ["1.SH", "2.SH", "3.SH", "4.SH"]


def test_failed_request_aborts_sync_despite_task_retry(
    spark, lake, tmp_path, repeated_tasks
):
    http_service = service(tmp_path / "calls", broken="2.SH")
    symbol_file = tmp_path / "symbols.txt"
    symbol_file.write_text("1.SH\n2.SH\n3.SH")
    options = {
        "chunk_size": 1,
        "concurrency": 1,
        "symbol_file": str(symbol_file),
        "incremental": True,
    }
    with pytest.raises(ServiceError, match="HTTP 500"):
        sync_daily(spark, http_service, lake.root, *JANUARY, **options)
    assert Watermark(spark, lake.location(DAILY_WATERMARK)).read() is None
    assert collect_tuples(lake.table(SENT_REQUESTS).read(), "batch_no", "outcome") == [
        (1, "answered"),
        (2, "http_error"),
    ]


@pytest.mark.parametrize("is_landed", [False, True])
def test_recovers_replies_after_crash_before_ledger_write(
    spark, lake, tmp_path, monkeypatch, is_landed
):
    call_log = tmp_path / "calls"
    original_land = RawReplies.land

    def failing_land(raw_layer, replies_df):
        if is_landed:
            original_land(raw_layer, replies_df)
        raise OSError("power cut")

    def fetch(count: int):
        with ledgered(service(call_log), lake, "sync") as ledgered_service:
            return ledgered_service.fetch_bars(
                make_requests(spark, count), concurrency=count
            )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(RawReplies, "land", failing_land)
        fetch(2)
    for df in (fetch(3), get_raw_layer(lake).read(), lake.table(SENT_REQUESTS).read()):
        assert collect_tuples(df, "batch_no") == [(1,), (2,), (3,)]
    assert sorted(call_log.read_text().split()) == ["1.SH", "2.SH", "3.SH"]


def test_next_fetch_retries_requests_that_failed_or_have_truncated_receipts(
    spark, tmp_path
):
    call_log = tmp_path / "calls"
    receipts_dir = tmp_path / "receipts"
    service(call_log, broken="3.SH").send_bar_requests(
        make_requests(spark, 3), 1, False, str(receipts_dir)
    )
    (truncated_receipt,) = (
        receipt for receipt in receipts_dir.iterdir() if "1.SH" in receipt.read_text()
    )
    truncated_receipt.write_bytes(truncated_receipt.read_bytes()[:-5])
    replies_df = service(call_log).send_bar_requests(
        make_requests(spark, 3), 1, False, str(receipts_dir)
    )
    assert (
        call_log.read_text().split()[3:] == ["1.SH", "3.SH"]
        and collect_tuples(replies_df, "status") == [(200,)] * 3
    )


def test_only_in_flight_requests_finish_after_failure(spark, tmp_path):
    call_log = tmp_path / "calls"
    with pytest.raises(ServiceError, match="HTTP 500"):
        service(call_log, broken="1.SH", seconds=0.3).fetch_bars(
            make_requests(spark, 400), concurrency=4
        )
    requested_symbols = call_log.read_text().split()
    assert len(requested_symbols) - requested_symbols.index("1.SH") <= 4


def test_rerun_resumes_failed_sync_and_refetches_after_completed_sync(
    spark, lake, tmp_path
):
    call_log = tmp_path / "calls"
    symbol_file = tmp_path / "symbols.txt"
    symbol_file.write_text("\n".join(f"{n}.SH" for n in range(1, 5)))

    def run_sync(http_service: HttpService) -> list[str]:
        call_log.write_text("")
        sync_daily(
            spark,
            http_service,
            lake.root,
            *JANUARY,
            chunk_size=1,
            concurrency=1,
            symbol_file=str(symbol_file),
        )
        return call_log.read_text().split()

    with pytest.raises(ServiceError, match="invalid JSON"):
        run_sync(service(call_log, broken="3.SH", answer=(200, b"<html>")))
    assert not lake.table(DAILY_BARS).exists() and collect_tuples(
        get_raw_layer(lake).read(), "batch_no"
    ) == [(1,), (2,)]
    assert (
        json.loads(Path(lake.location("meta/ingestion/runs/sync.json")).read_text())[
            "status"
        ]
        == "failed"
    )

    assert (
        run_sync(service(call_log)) == ["3.SH", "4.SH"]
        and lake.table(DAILY_BARS).read().count() == 4
    )
    assert collect_tuples(
        lake.table(SENT_REQUESTS).read(), "run_no", "batch_no", "outcome"
    ) == [
        (1, 1, "answered"),
        (1, 2, "answered"),
        (1, 3, "bad_json"),
        (2, 3, "answered"),
        (2, 4, "answered"),
    ]
    with ledgered(service(call_log), lake, "sync") as ledgered_service:
        ledgered_service.fetch_bars(make_requests(spark, 4), 1)
    assert call_log.read_text().split()[2:] == ["1.SH", "2.SH", "3.SH", "4.SH"]


def test_reply_fetched_before_window_end_is_not_reused_on_later_day(
    spark, lake, tmp_path, monkeypatch
):
    class NextDayDatetime(datetime):
        @classmethod
        def now(cls, tz=None):
            return datetime.now(tz) + timedelta(days=1)

    call_log = tmp_path / "calls"
    future_date = date.today() + timedelta(days=9)
    for _ in range(2):
        with pytest.raises(ServiceError), ledgered(
            service(call_log, broken="2.SH"), lake, "sync"
        ) as ledgered_service:
            ledgered_service.fetch_bars(
                make_requests(spark, 2, (future_date, future_date)), 1
            )
        monkeypatch.setattr(request_ledger, "datetime", NextDayDatetime)
    assert call_log.read_text().split() == ["1.SH", "2.SH"] * 2


def test_backfill_continues_after_failed_request(spark, lake, tmp_path):
    upsert_feed(
        make_df(spark, "daily_feed", [make_bar(1, "0.SH", JANUARY[1])]),
        lake.table(DAILY_BARS),
    )
    stocks = [{"seq": n, "symbol": f"{n}.SH", "asset_type": "stock"} for n in range(4)]
    upsert_instruments(make_df(spark, "instruments", stocks), lake)
    report = backfill_daily(
        spark,
        service(tmp_path / "calls", broken="1.SH"),
        lake.root,
        chunk_size=1,
        concurrency=1,
    )
    assert collect_tuples(report.days, "symbol", "outcome") == [
        ("1.SH", "failed"),
        ("2.SH", "filled"),
        ("3.SH", "filled"),
    ]
    assert (
        get_raw_layer(lake).read().count(),
        collect_tuples(lake.table(FAILED_REPLIES).read(), "status"),
    ) == (2, [(500,)])
    assert Counter(collect_tuples(lake.table(SENT_REQUESTS).read(), "outcome")) == {
        ("answered",): 2,
        ("http_error",): 1,
    }


def test_landing_reads_stored_payloads_only_if_crash_left_index_incomplete(
    spark, lake, monkeypatch
):
    raw_layer = get_raw_layer(lake)
    original_append = Table.append

    def land_replies(count: int) -> None:
        raw_layer.land(
            make_df(
                spark,
                "market_replies",
                [reply(reply_id, {}) for reply_id in range(count)],
            )
        )

    def fail_on_index_append(table, df):
        if table.layout is RAW_INDEX:
            raise OSError("power cut")
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "append", fail_on_index_append)
        land_replies(1)
    land_replies(2)
    assert collect_tuples(raw_layer.read(), "reply_id") == [(0,), (1,)]
    for name in (
        name
        for name in list_data_files(raw_layer.table.location)
        if name.endswith(".json")
    ):
        Path(raw_layer.table.location, name).write_text("")
    land_replies(3)
    assert collect_tuples(raw_layer.read(), "reply_id") == [(2,)]
