"""Merge bars from multiple sources, symbol variants and loads into one table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import BAR_KEY
from barhouse.functions.symbols import standard_symbol
from barhouse.functions.text import quoted
from barhouse.lake.distribution import Written
from barhouse.lake.journal import Journal, merge_and_log
from barhouse.lake.layouts import DAILY_BARS, MINUTE_FEEDS, Layout
from barhouse.lake.table import Lake, Table
from barhouse.operators.feeds import (
    current_bars,
    has_partition_keys,
    count_series_rows,
    deduplicate_skewed_symbols,
)
from barhouse.operators.latest import latest_per_key
from barhouse.sources import market_bars
from barhouse.sources.deliveries import DAILY_FILES
from barhouse.sources.records import read_records, valid_records
from barhouse.workspace import checkpointed

# Sources of the daily table, from lowest to highest priority.
FEEDS = ("staged", "archive", "reply")


def unify_feeds(
    staged: DataFrame, archives: DataFrame, replies: DataFrame
) -> DataFrame:
    """Combine the staged feed, daily archives and service replies into one bar per symbol and date.

    The latest bar from the highest-priority source supplies all values. ``source`` names that source, and
    ``sightings`` counts the sources that contain the key. All three are deduplicated in a single shuffle.
    """
    parsed_replies = market_bars.open_bar_replies(
        market_bars.filter_by_period(replies, market_bars.DAILY),
        ["reply_id", "fetched_at"],
    )
    reply_bars = market_bars.with_lineage(
        market_bars.select_dated_bars(market_bars.bars_of(parsed_replies))
    )
    sources = (
        staged.filter(has_partition_keys()).drop("source"),
        valid_records(read_records(archives, DAILY_FILES)).drop("file_id"),
        reply_bars.drop("ts_raw", "extra_json").withColumnRenamed(
            "bar_no", "record_no"
        ),
    )
    candidate_bars = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            df.withColumn("trust", F.lit(priority))
            for priority, df in enumerate(sources)
        ),
    )
    order_columns = ["trust", "seq", "reply_id", "path", "member_no", "record_no"]
    bars = latest_per_key(
        candidate_bars,
        BAR_KEY,
        order_columns,
        F.expr("bit_count(bit_or(1 << trust)) AS sightings"),
    )
    return bars.withColumn("source", F.get(F.lit(list(FEEDS)), "trust")).drop(
        "trust", "path", "member_no", "record_no"
    )


def tag_with_feed(bars: DataFrame, feed_name: str) -> tuple[DataFrame, dict[str, str]]:
    """Return minute bars tagged with one of ``MINUTE_FEEDS``, and a merge expression for each key's feed bitmask."""
    tagged_bars = bars.withColumns(
        {"feed": F.lit(feed_name), "feeds": F.lit(1 << MINUTE_FEEDS.index(feed_name))}
    )
    return tagged_bars, {"feeds": "bit_or(feeds) OVER {key}"}


def _prepare_merge(feed: DataFrame, layout: Layout) -> tuple[DataFrame, dict]:
    """Return the feed rows to merge and the merge options.

    A single count over the feed finds both the skewed symbols and the partition sizes. All other symbols are
    deduplicated in the shuffle that the write already performs.
    """
    partition_columns = layout.partition_by
    derived_columns = layout.derived()
    series_counts = (
        count_series_rows(feed)
        .filter(has_partition_keys())
        .withColumns({name: derived_columns[name] for name in partition_columns})
    )
    partition_stats = series_counts.groupBy(*partition_columns).agg(
        F.expr("sum(count) AS count"),
        F.expr("collect_set(IF(is_crowded, symbol, NULL)) AS crowded"),
    )
    partition_stats = checkpointed(partition_stats)
    bars = deduplicate_skewed_symbols(
        feed, partition_stats.selectExpr("explode(crowded) AS symbol")
    )
    merge_exprs = None
    if "feeds" in layout.columns:
        bars, merge_exprs = tag_with_feed(bars, "staged")
    return bars, {
        "newest_by": ["seq"],
        "counts": partition_stats.drop("crowded"),
        "carried": merge_exprs,
        "cache": False,
    }


def upsert_feed(feed: DataFrame, table: Table) -> Written:
    """Upsert a daily or minute feed, keeping the incoming or existing row with the highest ``seq`` per key.

    Existing bars from other sources have no ``seq``, so the feed takes precedence over them.
    """
    bars, options = _prepare_merge(feed, table.layout)
    return table.merge(bars, **options)


def publish_feed(feed: DataFrame, lake: Lake, layout: Layout) -> Written:
    """Upsert a feed like ``upsert_feed``, and record the load in the ingestion log and watermark table."""
    bars, options = _prepare_merge(feed, layout)
    return merge_and_log(lake, layout, "staged", bars, **options)


def apply_corrections(feed: DataFrame, lake: Lake, load_id: str) -> DataFrame:
    """Upsert a daily feed's current bars, overwriting existing bars regardless of ``seq``.

    Each bar is stored with ``load_id`` and a ``replaced`` flag that is true if it overwrote a bar from another load.
    Returns the rewritten partitions, with the ``count`` of bars merged into each.
    """
    replaced_template = "IF(_new, bool_or(NOT _new AND (load_id IS DISTINCT FROM %s OR replaced)) OVER {key}, replaced)"
    bars = current_bars(feed).withColumns(
        {"load_id": F.lit(load_id), "replaced": F.lit(False)}
    )
    journal = Journal(lake, DAILY_BARS)
    journal.merge(
        "corrections", bars, carried={"replaced": replaced_template % quoted(load_id)}
    )
    return checkpointed(
        journal.changed_partitions().selectExpr(
            *DAILY_BARS.partition_by, "row_count AS count"
        )
    )


def merge_symbol_variants(feed: DataFrame) -> DataFrame:
    """Normalize symbols and keep the bar with the highest ``seq`` per normalized symbol and time.

    Each bar retains its ``raw_symbol``, and ``spellings`` counts the symbol variants seen for its key. Rows whose
    symbol cannot be normalized are dropped; ``count_unmapped_symbols`` reports them.
    """
    latest_per_variant = latest_per_key(
        feed.filter("time IS NOT NULL"), BAR_KEY, ["seq"]
    ).withColumnRenamed("symbol", "raw_symbol")
    normalized = latest_per_variant.withColumn(
        "symbol", standard_symbol("raw_symbol")
    ).filter("symbol IS NOT NULL")
    bars = latest_per_key(normalized, BAR_KEY, ["seq"], F.expr("count(*) AS spellings"))
    return bars.withColumn("exchange", F.expr("right(symbol, 2)"))


def count_unmapped_symbols(feed: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each ``raw_symbol`` that cannot be normalized."""
    symbol_counts = feed.groupBy(F.expr("symbol AS raw_symbol")).agg(
        F.expr("count(*) AS row_count")
    )
    return symbol_counts.filter(standard_symbol("raw_symbol").isNull())
