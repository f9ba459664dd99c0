"""Parse sector membership from market-data service replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.sources.payloads import find_codes
from barhouse.sources.replies import parse_replies

# The sector under which the service lists the whole A-share market.
WHOLE_MARKET_SECTOR = "沪深A股"


def read_sector_snapshots(replies: DataFrame) -> DataFrame:
    """Count the ``mentions`` of each ``code`` per ``sector_name`` and ``snapshot_date`` in successful replies.

    A reply without codes produces a row with a null code, because an empty sector is still a snapshot.
    """
    parsed_replies = parse_replies(
        replies, find_codes, {}, keep=["sector_name", "fetched_at"]
    ).filter("failure IS NULL")
    codes = parsed_replies.selectExpr(
        "sector_name",
        "date(fetched_at) AS snapshot_date",
        "explode_outer(items.symbol) AS code",
    )
    return codes.groupBy("sector_name", "snapshot_date", "code").agg(
        F.expr("count(code) AS mentions")
    )


def read_sector_codes(replies: DataFrame) -> DataFrame:
    """Return the result of ``read_sector_snapshots`` without the placeholder rows for empty replies."""
    return read_sector_snapshots(replies).filter("code IS NOT NULL")
