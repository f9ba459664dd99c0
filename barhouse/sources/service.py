"""Market-data service clients that call the live HTTP API or replay recorded replies."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barhouse import storage
from barhouse.errors import ServiceError
from barhouse.functions.times import EXCHANGE_ZONE, day_key
from barhouse.operators.lookup import join_lookup
from barhouse.operators.sizing import semi_join
from barhouse.sources.payloads import parse_body
from barhouse.sources.receipts import ReplyCache
from barhouse.task_files import SharedFlag
from barhouse.workspace import checkpointed, new_temp_location

DEFAULT_CONCURRENCY = 8
MAX_CONCURRENCY = 1000
DEFAULT_TIMEOUT_SECONDS = 30

# The service's endpoints for bars, for one sector's members and for the list of sectors.
MARKET_PATH = "/api/v1/data/market"
SECTOR_PATH = "/api/v1/data/sector"
SECTOR_LIST_PATH = "/api/v1/data/sectors"

_OUTCOME_SCHEMA = pa.schema(
    {"reply_id": pa.int64(), "fetched_at": pa.timestamp("us"), "status": pa.int32()}
    | dict.fromkeys(("body", "failure", "error_message"), pa.string())
)

Transport = Callable[[urllib.request.Request, float], tuple[int, bytes]]


class MarketService(Protocol):
    """Maps DataFrames of requests to DataFrames of replies (``reply_id, fetched_at, status, body``).

    Implementations may return more than was requested, so callers must filter the replies.
    """

    def fetch_bars(
        self, requests: DataFrame, concurrency: int, stop_at_failure: bool = True
    ) -> DataFrame:
        """Fetch replies to planned bar requests, including the request columns and the ``vendor``.

        With ``stop_at_failure``, a live service raises ``ServiceError`` on the first failed request. Otherwise, and
        always for a recorded service, failures are returned as rows.
        """

    def fetch_sectors(self, sectors: DataFrame, concurrency: int) -> DataFrame:
        """Fetch replies that list the members of each ``sector_name``."""


@dataclass(frozen=True)
class RecordedService:
    """Replays stored replies, for backfills and dry runs that must not call the vendor.

    With ``only_asked``, a bar reply is returned only if its original request overlaps a requested symbol and date.
    """

    market_replies: DataFrame
    sector_replies: DataFrame
    only_asked: bool = False

    def fetch_bars(
        self, requests: DataFrame, concurrency: int, stop_at_failure: bool = True
    ) -> DataFrame:
        if not self.only_asked:
            return self.market_replies
        join_key_exprs = "period", "explode(stock_codes) AS symbol"
        requested = requests.selectExpr(
            *join_key_exprs, "start_date AS first_day", "end_date AS last_day"
        )
        recorded = self.market_replies.selectExpr(
            *join_key_exprs, "start_date", "end_date", "reply_id"
        )
        joined = join_lookup(recorded, requested, ["period", "symbol"])
        overlapping = joined.where("start_date <= last_day AND end_date >= first_day")
        return semi_join(self.market_replies, overlapping, ["reply_id"])

    def fetch_sectors(self, sectors: DataFrame, concurrency: int) -> DataFrame:
        return self.sector_replies


def send_over_http(
    request: urllib.request.Request, timeout: float
) -> tuple[int, bytes]:
    """Send a request and return the response status and body, even for HTTP errors. This is the default transport."""
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as error:
        return error.code, error.read()


def bar_request_json() -> Column:
    """Build the JSON POST body for a planned bar request."""
    dates = [day_key(name).alias(name) for name in ("start_date", "end_date")]
    return F.to_json(
        F.struct(
            "stock_codes",
            *dates,
            "period",
            "adjust_type",
            "fill_data",
            "disable_download",
        )
    )


def raise_first_failure(replies: DataFrame) -> DataFrame:
    """Raise ``ServiceError`` for the earliest failure, or return the replies unchanged if none failed."""
    failures = (
        replies.where("failure IS NOT NULL")
        .orderBy("reply_id")
        .select("error_message", "failure", "status")
    )
    if first_failure := failures.first():
        raise ServiceError(*first_failure)
    return replies


@dataclass(frozen=True)
class HttpService:
    """Calls the service from the executors using ``concurrency`` tasks, each sending one request at a time.

    A missing response, an error status or invalid JSON is returned as a row, since raising would make Spark retry the
    task. To fail fast, the task sets a flag in the shared folder that all tasks check before each request, so only
    in-flight requests finish. Every outcome is cached, so a task retried after executor loss resends only the request
    that was in flight.
    """

    base_url: str
    token: str | None = field(default=None, repr=False)
    timeout: float = DEFAULT_TIMEOUT_SECONDS
    vendor: str = "api"
    transport: Transport = send_over_http

    def send_bar_requests(
        self,
        requests: DataFrame,
        concurrency: int,
        stop_at_failure: bool,
        cache_dir: str | None = None,
    ) -> DataFrame:
        """Send bar requests, earlier windows first, and return one row per request sent.

        Failures have ``failure`` and ``error_message``. Fetches with the same ``cache_dir`` share successful replies.
        """
        payloads = requests.withColumn("_payload", bar_request_json())
        return self._send(
            MARKET_PATH,
            payloads,
            concurrency,
            ["start_date", "batch_no"],
            stop_at_failure,
            cache_dir,
        )

    def fetch_bars(
        self,
        requests: DataFrame,
        concurrency: int = DEFAULT_CONCURRENCY,
        stop_at_failure: bool = True,
    ) -> DataFrame:
        replies = self.send_bar_requests(requests, concurrency, stop_at_failure)
        return raise_first_failure(replies) if stop_at_failure else replies

    def fetch_sectors(
        self, sectors: DataFrame, concurrency: int = DEFAULT_CONCURRENCY
    ) -> DataFrame:
        requests = sectors.selectExpr(
            "sector_name", "to_json(struct(sector_name)) AS _payload"
        )
        return raise_first_failure(self._send(SECTOR_PATH, requests, concurrency))

    def fetch_sector_list(self, spark: SparkSession) -> DataFrame:
        """Fetch a single reply whose body lists the service's sectors."""
        return raise_first_failure(
            self._send(
                SECTOR_LIST_PATH, spark.sql("SELECT string(NULL) AS _payload"), 1
            )
        )

    def call(self, path: str, payload: str | None) -> tuple[int, str]:
        """POST a JSON payload, or GET without one, and return the status and body of a successful reply."""
        request = urllib.request.Request(
            self.base_url.rstrip("/") + path, headers={"Accept": "application/json"}
        )
        if payload is not None:
            request.data = payload.encode()
            request.add_header("Content-Type", "application/json")
        if self.token:
            scheme = "" if self.token.lower().startswith("bearer ") else "Bearer "
            request.add_unredirected_header("Authorization", scheme + self.token)
        try:
            status, content = self.transport(request, self.timeout)
        except (OSError, HTTPException) as error:
            raise ServiceError(
                f"no answer from {path}: {error}", "no_response"
            ) from error
        body = content.decode(errors="replace")
        if not 200 <= status <= 299:
            raise ServiceError(
                f"HTTP {status} from {path}: {body:.200}", "http_error", status, body
            )
        try:
            parse_body(body)
        except ValueError as error:
            raise ServiceError(
                f"invalid JSON from {path}: {error}", "bad_json", status, body
            ) from error
        return status, body

    def _outcome(self, path: str, payload: str | None) -> dict:
        try:
            (status, body), failure = self.call(path, payload), {}
        except ServiceError as error:
            status, body, failure = (
                error.status,
                error.body,
                {"failure": error.failure, "error_message": str(error)},
            )
        now = datetime.now(EXCHANGE_ZONE).replace(tzinfo=None)
        # Combine the arrival time and partition ID so that reply IDs are unique and increase across runs.
        reply_id = (
            time.time_ns() // 1000 * MAX_CONCURRENCY + TaskContext.get().partitionId()
        )
        return {
            "reply_id": reply_id,
            "fetched_at": now,
            "status": status,
            "body": body,
        } | failure

    def _send(
        self,
        path: str,
        requests: DataFrame,
        concurrency: int,
        order_cols: Sequence[str] = ("_payload",),
        stop_at_failure: bool = True,
        cache_dir: str | None = None,
    ) -> DataFrame:
        if not 1 <= concurrency <= MAX_CONCURRENCY:
            raise ValueError(
                f"concurrency must be between 1 and {MAX_CONCURRENCY}, not {concurrency}"
            )
        spark = requests.sparkSession
        flag_path = new_temp_location(spark, "flag")
        stop_flag = SharedFlag.at(spark, flag_path) if stop_at_failure else None
        cache = ReplyCache(
            spark,
            cache_dir or new_temp_location(spark, "receipts"),
            self.base_url.rstrip("/") + path,
        )

        def send_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, payload in enumerate(batch["_payload"].to_pylist()):
                    outcome = cache.find(payload)
                    row = batch.take([index])
                    if outcome is None:
                        if stop_flag and stop_flag.is_set():
                            return
                        outcome = self._outcome(path, payload)
                        cache.keep(payload, outcome)
                    if stop_flag and "failure" in outcome:
                        stop_flag.set()
                    for column in _OUTCOME_SCHEMA:
                        row = row.append_column(
                            column, pa.array([outcome.get(column.name)], column.type)
                        )
                    yield row

        schema = f"{requests.schema.toDDL()}, {from_arrow_schema(_OUTCOME_SCHEMA, prefer_timestamp_ntz=True).toDDL()}"
        replies = (
            requests.repartition(concurrency)
            .sortWithinPartitions(*order_cols)
            .mapInArrow(send_partition, schema)
        )
        replies = checkpointed(
            replies.withColumn("vendor", F.lit(self.vendor)).drop("_payload")
        )
        # A fetch that stopped early but has no failure row would otherwise be mistaken for a complete result.
        if (
            storage.exists(spark, flag_path)
            and replies.where("failure IS NOT NULL").isEmpty()
        ):
            raise ServiceError(
                f"a request to {path} failed, and its task and receipt were lost",
                "no_response",
            )
        return replies
