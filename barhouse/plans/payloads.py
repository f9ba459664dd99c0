"""Pipelines that flatten, audit, archive and replay service payloads."""

from pyspark.sql import DataFrame, SparkSession

from barhouse.functions.bars import MEASURES
from barhouse.functions.symbols import exchange_of
from barhouse.jobs import jsonl_export, replay
from barhouse.lake.layouts import (
    DAILY_BARS,
    DAILY_JSONL,
    MINUTE_BARS,
    MINUTE_JSONL,
    RAW_REPLIES,
)
from barhouse.lake.raw import RawReplies
from barhouse.lake.table import Lake
from barhouse.quality import replies as reply_checks
from barhouse.sources import market_bars
from barhouse.sources.market_bars import MEASURE_KEYS
from barhouse.sources.tables import read_table
from barhouse.sources.ticks import TICK_KEYS, read_ticks

_PAYLOAD_BAR_COLUMNS = (
    "reply_id",
    "symbol",
    "bar_no",
    "exchange",
    "time",
    *MEASURE_KEYS,
)


def normalize_bar_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful replies into one normalized row per bar, preserving fields outside the lake schema."""
    parsed_replies = market_bars.open_bar_replies(
        read_table(spark, data_dir, "market_replies"),
        ["reply_id", "period"],
        extras=True,
    )
    bars = market_bars.bars_of(parsed_replies).withColumn(
        "extra_keys", market_bars.extra_keys()
    )
    return bars.selectExpr(
        "reply_id",
        "symbol AS stock_code",
        "bar_no",
        "period",
        "ts_raw",
        *MEASURE_KEYS,
        "extra_keys",
        "extra_json"
    )


def _parse_bars_for_period(
    spark: SparkSession, data_dir: str, period: str
) -> DataFrame:
    replies = market_bars.filter_by_period(
        read_table(spark, data_dir, "market_replies"), period
    )
    return market_bars.bars_of(market_bars.open_bar_replies(replies)).withColumn(
        "exchange", exchange_of("symbol")
    )


def to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the replies into daily bars that have an exchange and a date, without deduplicating."""
    return market_bars.select_dated_bars(
        _parse_bars_for_period(spark, data_dir, market_bars.DAILY)
    ).select(*_PAYLOAD_BAR_COLUMNS)


def to_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the replies into one-minute bars that have an exchange, with both raw and parsed timestamps."""
    bars = market_bars.select_timestamped_bars(
        _parse_bars_for_period(spark, data_dir, market_bars.ONE_MINUTE)
    )
    return bars.select(*_PAYLOAD_BAR_COLUMNS, "ts_raw")


def normalize_tick_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful replies into one row per tick, with a five-level order book."""
    ticks = read_ticks(read_table(spark, data_dir, "tick_replies")).withColumn(
        "exchange", exchange_of("symbol")
    )
    return ticks.select("reply_id", "symbol", "tick_no", "exchange", "time", *TICK_KEYS)


def profile_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the unrecognized fields in each vendor's bars."""
    return reply_checks.extra_field_profile(
        read_table(spark, data_dir, "market_replies")
    )


def audit_market_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each bar reply against its request."""
    return reply_checks.audit_replies(read_table(spark, data_dir, "market_replies"))


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reliability and completeness of each vendor's replies."""
    return reply_checks.build_vendor_scorecard(audit_market_replies(spark, data_dir))


def vendor_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily closing prices that differ between vendors."""
    return reply_checks.find_vendor_mismatches(
        read_table(spark, data_dir, "market_replies")
    )


def _land_raw_replies(spark: SparkSession, data_dir: str, lake: Lake) -> RawReplies:
    raw_layer = RawReplies(spark, lake.location(RAW_REPLIES.folder))
    raw_layer.land(read_table(spark, data_dir, "market_replies"))
    return raw_layer


def archive_raw_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land successful replies in the raw layer and return each stored payload with its bar count."""
    columns = ["reply_id", "vendor", "type", "trade_date", "batch_no"]
    archived_replies = market_bars.open_bar_replies(
        _land_raw_replies(spark, data_dir, Lake.empty(spark)).read(),
        [*columns, "body"],
        measures=(),
    )
    return archived_replies.selectExpr(
        *columns, "body AS payload", "bigint(size(items)) AS bar_count"
    )


def replay_raw_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily table using only the raw layer and return its bars."""
    lake = Lake.empty(spark)
    replay.replay_daily(
        spark, _land_raw_replies(spark, data_dir, lake).table.location, lake.root
    )
    bars = lake.table(DAILY_BARS).read()
    return bars.select(
        "symbol",
        "exchange",
        "time",
        *MEASURES,
        "adj_factor",
        "turnover_rate",
        "source",
        "ingested_at"
    )


def replay_raw_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the one-minute table using only the raw layer and return its bars."""
    lake = Lake.empty(spark)
    replay.replay_minutes(
        spark, _land_raw_replies(spark, data_dir, lake).table.location, lake.root
    )
    bars = lake.table(MINUTE_BARS).read()
    return bars.select(
        "symbol",
        "exchange",
        "time",
        "trade_date",
        "bar_minute_key",
        *MEASURES,
        "vwap",
        "source",
        "ingested_at"
    )


def route_bars_to_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bars from the replies to the daily and minute JSON Lines datasets and return their union."""
    lake = Lake.empty(spark)
    jsonl_export.export_bars_to_jsonl(
        read_table(spark, data_dir, "market_replies"), lake
    )
    return jsonl_export.read_jsonl_dataset(lake, DAILY_JSONL).union(
        jsonl_export.read_jsonl_dataset(lake, MINUTE_JSONL)
    )
