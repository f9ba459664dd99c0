"""Raw layer: stores unmodified service payloads so that curated tables can be rebuilt from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.lake.layouts import RAW_INDEX, RAW_REPLIES
from barhouse.lake.state import StateFile
from barhouse.lake.table import Table
from barhouse.sources.market_bars import DAILY, ONE_MINUTE, filter_by_period
from barhouse.sources.replies import with_failure
from barhouse.workspace import checkpointed

# Maps each period to its ``type`` partition value. Unlisted periods use their own name.
RAW_TYPES = {DAILY: "daily", ONE_MINUTE: "minute"}

# Reply IDs alone are not unique across recordings.
_REPLY_KEY = ["reply_id", "fetched_at"]


class RawReplies:
    """Raw replies stored as JSON Lines, partitioned by vendor, type and request end date.

    A small Parquet index tracks the stored replies, so new ones can be deduplicated without reading any payloads.
    """

    def __init__(self, spark: SparkSession, raw_root: str):
        self.table = Table(spark, raw_root, RAW_REPLIES)
        self._index = Table(spark, f"{raw_root}/{RAW_INDEX.folder}", RAW_INDEX)
        self._index_state = StateFile(spark, f"{self._index.location}.state")

    def land(self, replies_df: DataFrame) -> None:
        """Append valid bar replies that are not already stored. Blank bodies are stored as JSON null.

        Parsing is skipped if the input already has a ``failure`` column.
        """
        new_df = replies_df.selectExpr("*", "period AS type", "end_date AS trade_date")
        if self.table.exists():
            self._complete_index()
            index_df = self._index.read_within(self._index.conform(new_df))
            new_df = new_df.join(index_df, _REPLY_KEY, "left_anti")
        if "failure" not in new_df.columns:
            new_df = with_failure(
                new_df,
                [
                    name
                    for name in new_df.columns
                    if name in (*RAW_REPLIES.columns, "body")
                ],
            )
        valid_df = new_df.filter("failure IS NULL").replace(RAW_TYPES, subset="type")
        valid_df = checkpointed(
            valid_df.selectExpr(
                "* EXCEPT (body)", r"IF(body RLIKE r'(?U)\S', body, 'null') AS payload"
            )
        )
        self._index_state.write(is_complete=False)
        self.table.append(valid_df)
        self._index.append(valid_df)
        self._index_state.write(is_complete=True)

    def _complete_index(self) -> None:
        """Backfill index entries for payloads left by an interrupted write or stored without an index."""
        if not self._index_state.read().get("is_complete"):
            self._index.append(
                self.table.read().join(self._index.read(), _REPLY_KEY, "left_anti")
            )

    def stream(self, period: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream one period's payloads as replies, starting from the earliest stored payload."""
        raw_df = self.table.read_stream(files_per_batch).filter(
            F.col("type") == RAW_TYPES.get(period, period)
        )
        return _as_replies(filter_by_period(raw_df.fillna("", "vendor"), period))

    def read(
        self,
        period: str | None = None,
        vendor: str | None = None,
        first_date: date | None = None,
        last_date: date | None = None,
    ) -> DataFrame:
        """Read stored payloads as replies. Each argument provided adds a partition filter."""
        raw_df = self.table.read().fillna("", "vendor")
        if period is not None:
            raw_df = filter_by_period(raw_df, period).filter(
                F.col("type") == RAW_TYPES.get(period, period)
            )
        if vendor is not None:
            raw_df = raw_df.filter(F.col("vendor") == vendor)
        if first_date is not None:
            raw_df = raw_df.filter(F.col("trade_date") >= first_date)
        if last_date is not None:
            raw_df = raw_df.filter(F.col("trade_date") <= last_date)
        return _as_replies(raw_df)


def _as_replies(raw_df: DataFrame) -> DataFrame:
    return raw_df.selectExpr("* EXCEPT (payload)", "200 AS status", "payload AS body")
