"""Resolve each daily bar by vendor consensus, so that the table does not depend on sync order."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import BAR_KEY
from barhouse.lake.distribution import Written
from barhouse.lake.journal import merge_and_log
from barhouse.lake.layouts import DAILY_BARS
from barhouse.lake.table import Lake
from barhouse.operators.latest import latest_per_key, top_per_key
from barhouse.sources import market_bars

_ARRIVAL_ORDER = ("recording", *market_bars.REPLY_ORDER)
_LINEAGE_COLUMNS = ("reply_id", "vendor", "fetched_at")


def get_latest_vendor_bars(recordings: Sequence[DataFrame]) -> DataFrame:
    """Return each vendor's latest daily bar per symbol and date. Later reply tables take precedence."""
    indexed_replies = (
        replies.select(
            *_LINEAGE_COLUMNS,
            "period",
            "status",
            "body",
            F.lit(index).alias("recording"),
        )
        for index, replies in enumerate(recordings)
    )
    daily_replies = market_bars.filter_by_period(
        reduce(DataFrame.union, indexed_replies), market_bars.DAILY
    )
    parsed_replies = market_bars.open_bar_replies(
        daily_replies, ["recording", *_LINEAGE_COLUMNS]
    )
    bars = market_bars.select_dated_bars(market_bars.bars_of(parsed_replies)).drop(
        "ts_raw", "extra_json"
    )
    return latest_per_key(bars, [*BAR_KEY, "vendor"], _ARRIVAL_ORDER)


def select_consensus_bars(
    vendor_bars: DataFrame, preferred_vendors: Sequence[str] = ()
) -> DataFrame:
    """Select, per key, the entire bar whose close most vendors agree on. Only finite, positive closes get ``support``.

    Ties are broken by ``preferred_vendors`` order, then by vendor name. ``sightings`` counts the candidate
    bars, and ``overruled`` is true if the most recently received bar came from a different vendor.
    """
    partition_sql = f"PARTITION BY {', '.join(BAR_KEY)}"
    vendor_rank = F.array_position(
        F.array(*map(F.lit, preferred_vendors), "vendor"), F.col("vendor")
    )
    scored_bars = (
        vendor_bars.repartition(*BAR_KEY)
        .withColumn("preference", vendor_rank)
        .selectExpr(
            "*",
            f"IF(close > 0 AND close < double('inf'), count(*) OVER ({partition_sql}, close), 0) AS support",
            f"count(*) OVER ({partition_sql}) AS sightings",
            f"vendor IS DISTINCT FROM max_by(vendor, struct({', '.join(_ARRIVAL_ORDER)})) OVER ({partition_sql}) AS overruled",
        )
    )
    consensus_bars = top_per_key(
        scored_bars, BAR_KEY, ["support DESC", "preference", "vendor"], 1, "place"
    )
    return consensus_bars.drop("place", "preference", "recording", "bar_no")


def resolve_vendors(
    recordings: Sequence[DataFrame], lake: Lake, preferred_vendors: Sequence[str] = ()
) -> Written:
    """Merge the consensus bar for each symbol and date into the daily table."""
    bars = market_bars.with_lineage(
        select_consensus_bars(get_latest_vendor_bars(recordings), preferred_vendors)
    )
    return merge_and_log(lake, DAILY_BARS, "vendor_vote", bars)
