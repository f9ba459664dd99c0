"""Shared first step for loads of service replies: save successful replies and quarantine failed ones."""

import logging

from pyspark.sql import DataFrame

from barhouse.lake.layouts import FAILED_REPLIES, RAW_REPLIES
from barhouse.lake.raw import RawReplies
from barhouse.lake.table import Lake
from barhouse.sources.replies import with_failure
from barhouse.workspace import cached, checkpoint_with_metrics

REPLY_COLUMNS = (
    "reply_id",
    "vendor",
    "start_date",
    "end_date",
    "batch_no",
    "status",
    "fetched_at",
)

log = logging.getLogger(__name__)


def get_raw_layer(lake: Lake) -> RawReplies:
    """Return the raw payload store under the lake's root."""
    return RawReplies(lake.spark, lake.location(RAW_REPLIES.folder))


def land_replies(replies: DataFrame, lake: Lake) -> int:
    """Save successful bar replies to the raw layer, quarantine failed ones, and return the failure count."""
    with cached(
        with_failure(replies, [*REPLY_COLUMNS, "period", "body"])
    ) as validated_replies:
        get_raw_layer(lake).land(validated_replies)
        return quarantine_failed_replies(validated_replies, lake)


def quarantine_failed_replies(parsed_replies: DataFrame, lake: Lake) -> int:
    """Write failed replies to the error table and return their count. The input must include ``REPLY_COLUMNS``."""
    table = lake.table(FAILED_REPLIES)
    replies = parsed_replies.drop("items", "body")
    failed, metrics = checkpoint_with_metrics(
        replies, "count(failure) AS count", only="failure IS NOT NULL"
    )
    if metrics["count"]:
        table.append_new(failed)
        log.warning("%d replies failed; see %s", metrics["count"], table.location)
    return metrics["count"]


def get_reply_failures(parsed_replies: DataFrame) -> DataFrame:
    """Return the source and error message of each failed reply, for the ingestion log."""
    message_sql = (
        "concat('reply ', reply_id, ' of ', fetched_at, ': ', failure) AS error_message"
    )
    return parsed_replies.filter("failure IS NOT NULL").selectExpr(
        "vendor AS source", message_sql
    )
