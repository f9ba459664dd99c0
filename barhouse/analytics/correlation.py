"""Pairwise correlations of daily returns between stocks that share a sector.

The full set of pairs is never materialized as rows. Sector members are hash-partitioned into blocks of
bounded size, and each pair of blocks forms a tile. A task computes a tile's correlations and emits a few
rows per symbol. Results are exact, and larger sectors only increase the number of tiles.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from barhouse.analytics.correlation_tiles import find_top_peers, summarize_links
from barhouse.analytics.returns import compute_daily_returns
from barhouse.operators.components import connected_components
from barhouse.operators.latest import top_per_key
from barhouse.operators.lookup import join_lookup
from barhouse.sources.sectors import WHOLE_MARKET_SECTOR, read_sector_codes
from barhouse.workspace import checkpointed

SYMBOLS_PER_BLOCK = 1_000
MAX_LISTED_SECTORS = 100


def get_peer_sectors(sector_responses: DataFrame) -> DataFrame:
    """Return every ``sector_name`` each ``symbol`` has ever belonged to, excluding the whole-market sector."""
    codes = read_sector_codes(
        sector_responses.filter(F.col("sector_name") != WHOLE_MARKET_SECTOR)
    )
    return codes.selectExpr("sector_name", "code AS symbol").distinct()


def _collect_return_series(bars: DataFrame) -> DataFrame:
    series = F.expr(
        "collect_list(struct(unix_date(time) AS day, day_return)) AS series"
    )
    return (
        compute_daily_returns(bars)
        .groupBy("symbol")
        .agg(series, F.expr("min(day_return) < max(day_return) AS varies"))
    )


def _group_into_tiles(
    series: DataFrame, members: DataFrame, min_days: int, block_size: int
) -> GroupedData:
    block_counts = members.groupBy("sector_name").agg(
        F.expr(f"ceil(count(*) / {block_size}) AS blocks")
    )
    valid_series = series.filter(f"varies AND size(series) >= {min_days}")
    member_series = join_lookup(members, block_counts, ["sector_name"]).join(
        valid_series, "symbol"
    )
    replicated = member_series.selectExpr(
        "*",
        "pmod(xxhash64(symbol), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    tile_rows = replicated.selectExpr(
        *members.columns,
        "series",
        "least(block, other) * blocks + greatest(block, other) AS tile",
        "block <= other AS is_left",
        "block >= other AS is_right",
    )
    return tile_rows.groupBy("sector_name", "tile")


def find_correlated_peers(
    bars: DataFrame,
    members: DataFrame,
    top_n: int = 5,
    min_days: int = 30,
    block_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Find each stock's ``top_n`` most correlated peers across all its sectors, using overlapping days."""
    tiles = _group_into_tiles(
        _collect_return_series(bars), checkpointed(members), min_days, block_size
    )
    candidates = tiles.applyInArrow(
        lambda tile: find_top_peers(tile, min_days, top_n),
        "symbol string, peer string, days bigint, correlation double, score double",
    )
    deduplicated = candidates.groupBy("symbol", "peer", "days").agg(
        F.expr("max(correlation) AS correlation"), F.expr("max(score) AS score")
    )
    top_peers = top_per_key(
        deduplicated, ["symbol"], ["score DESC", "peer"], top_n, "position"
    )
    return top_peers.select("symbol", "position", "peer", "days", "correlation")


def find_comovement_groups(
    bars: DataFrame,
    members: DataFrame,
    threshold: float = 0.6,
    min_days: int = 30,
    block_size: int = SYMBOLS_PER_BLOCK,
    max_listed_sectors: int = MAX_LISTED_SECTORS,
) -> DataFrame:
    """Group stocks into connected components, linking pairs with a correlation of at least ``threshold``.

    Every symbol with a return gets a ``group_id`` (the smallest symbol in its component), the ``group_size``,
    and its own ``link_count``.
    """
    series = checkpointed(_collect_return_series(bars))
    members = _with_earlier_sectors(checkpointed(members), max_listed_sectors)
    summaries = checkpointed(
        _group_into_tiles(series, members, min_days, block_size).applyInArrow(
            lambda tile: summarize_links(tile, min_days, threshold),
            "symbol string, root string, links bigint, named_links array<string>",
        )
    )
    named_links = (
        summaries.selectExpr("symbol", "explode(named_links)")
        .distinct()
        .selectExpr("symbol", "1L AS links")
    )
    links = (
        series.selectExpr("symbol", "0L AS links")
        .union(summaries.select("symbol", "links"))
        .union(named_links)
    )
    link_counts = links.groupBy("symbol").agg(F.expr("sum(links) AS link_count"))

    components = connected_components(summaries.select("symbol", "root")).toDF(
        "symbol", "group_id"
    )
    non_root_counts = components.groupBy("group_id").count()
    grouped = link_counts.join(components, "symbol", "left").withColumn(
        "group_id", F.coalesce("group_id", "symbol")
    )
    return join_lookup(grouped, non_root_counts, ["group_id"], "left").selectExpr(
        "symbol", "group_id", "coalesce(count, 0) + 1 AS group_size", "link_count"
    )


def _with_earlier_sectors(members: DataFrame, max_listed_sectors: int) -> DataFrame:
    """Add ``earlier``: the symbol's sectors that sort before this one, or null if it exceeds ``max_listed_sectors``."""
    within_limit = (
        members.groupBy("symbol").count().filter(f"count <= {max_listed_sectors}")
    )
    sector_lists = (
        members.join(within_limit, "symbol")
        .groupBy("symbol")
        .agg(F.expr("collect_list(sector_name) AS sectors"))
    )
    return members.join(sector_lists, "symbol", "left").selectExpr(
        *members.columns, "filter(sectors, name -> name < sector_name) AS earlier"
    )
