"""Record every request a job sends to the live service, so that a rerun sends only the unanswered ones."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.times import EXCHANGE_ZONE
from barhouse.jobs.reply_loads import get_raw_layer
from barhouse.lake.layouts import SENT_REQUESTS
from barhouse.lake.state import StateFile
from barhouse.lake.table import Lake
from barhouse.operators.sizing import filter_by_keys
from barhouse.sources.service import (
    HttpService,
    MarketService,
    bar_request_json,
    raise_first_failure,
)
from barhouse.workspace import checkpointed, new_temp_location

_ANSWER = ("reply_id", "vendor", "fetched_at", "status", "body")

log = logging.getLogger(__name__)


class AuditedService:
    """Wrapper that records the requests sent to the live service during one run of a ``job``.

    Successful replies are landed in the raw layer, then every request is logged in ``SENT_REQUESTS`` with its outcome,
    even if the fetch fails. Until a run of the job finishes, reruns read those replies from the raw layer instead of
    resending the requests. After that, the same request is sent again, because its data may have been corrected.

    Unfinished runs on the same day also share their receipts, which hold the replies of a run that crashed before
    landing them. Those replies are logged under the run that recovers them.
    """

    def __init__(self, service: HttpService, lake: Lake, job: str):
        self._service, self._job = service, job
        self._raw = get_raw_layer(lake)
        self._ledger = lake.table(SENT_REQUESTS)
        self._state = StateFile(
            lake.spark, lake.location(f"meta/ingestion/runs/{job}.json")
        )
        state = self._state.read()
        self.run_no = state.get("run_no", 0) + 1
        self._last_finished = state.get("last_finished", 0)
        self._receipts = state.get("receipts") or new_temp_location(
            lake.spark, "receipts"
        )

    def report(self, status: str) -> None:
        """Persist the run status: ``running``, ``failed`` or ``finished``."""
        last_finished, receipts = (
            (self.run_no, None)
            if status == "finished"
            else (self._last_finished, self._receipts)
        )
        self._state.write(
            run_no=self.run_no,
            status=status,
            last_finished=last_finished,
            receipts=receipts,
        )

    def fetch_sectors(self, sectors: DataFrame, concurrency: int) -> DataFrame:
        return self._service.fetch_sectors(sectors, concurrency)

    def fetch_bars(
        self, requests: DataFrame, concurrency: int, stop_at_failure: bool = True
    ) -> DataFrame:
        request_key = F.sha2(
            F.concat(F.lit(self._service.vendor), bar_request_json()), 256
        )
        requests = requests.withColumn("request_key", request_key)
        saved = None
        if self.run_no > self._last_finished + 1:
            joined = checkpointed(
                requests.join(self._saved_answers(), "request_key", "left")
            )
            requests = joined.filter("reply_id IS NULL").drop(*_ANSWER)
            saved = joined.filter("reply_id IS NOT NULL")

        receipts_location = f"{self._receipts}/{datetime.now(EXCHANGE_ZONE).date()}"
        replies = self._service.send_bar_requests(
            requests, concurrency, stop_at_failure, receipts_location
        )
        self._raw.land(replies)
        audit_columns = {
            "job": F.lit(self._job),
            "run_no": F.lit(self.run_no),
            "outcome": F.expr("ifnull(failure, 'answered')"),
        }
        self._ledger.append(replies.withColumns(audit_columns))
        if stop_at_failure:
            raise_first_failure(replies)
        return (
            replies
            if saved is None
            else replies.unionByName(saved, allowMissingColumns=True)
        )

    def _saved_answers(self) -> DataFrame:
        """Return the latest successful reply per request from unfinished runs, if its payload is still stored.

        Replies fetched on an earlier day, before their date range had ended, may be incomplete and are excluded.
        """
        sent_requests = self._ledger.read().filter(F.col("job") == self._job)
        is_complete = f"date(fetched_at) >= least(end_date + 1, DATE '{datetime.now(EXCHANGE_ZONE).date()}')"
        answered = sent_requests.filter(
            f"run_no > {self._last_finished} AND outcome = 'answered' AND {is_complete}"
        )
        answered = answered.filter(f"run_no < {self.run_no}")
        latest_reply_ids = answered.groupBy("request_key").agg(
            F.max("reply_id").alias("reply_id")
        )
        payloads = filter_by_keys(
            self._raw.read(),
            answered.selectExpr("end_date AS trade_date"),
            ["trade_date"],
        )
        return latest_reply_ids.join(payloads.select(*_ANSWER), "reply_id")


@contextmanager
def ledgered(service: MarketService, lake: Lake, job: str) -> Iterator[MarketService]:
    """Yield an audited service for one job run, marked finished on success. A recorded service is yielded as is."""
    if not isinstance(service, HttpService):
        yield service
        return
    audited = AuditedService(service, lake, job)
    audited.report("running")
    try:
        yield audited
    except Exception:
        log.warning(
            "run %d of %s failed; the answers that it got are kept for the next one",
            audited.run_no,
            job,
        )
        audited.report("failed")
        raise
    audited.report("finished")
