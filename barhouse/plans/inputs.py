"""Helpers that read staged tables and prepare them as pipeline inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.operators.feeds import (
    current_bars,
    get_current_series,
    has_partition_keys,
)
from barhouse.operators.trading_days import TradingCalendar
from barhouse.sources.deliveries import (
    DAILY_FILES,
    INDEX_FILES,
    MINUTE_FILES,
    FileKind,
    get_current_files,
)
from barhouse.sources.tables import read_table
from barhouse.workspace import new_temp_location

DELIVERY_TABLES = {
    DAILY_FILES: "daily_archives",
    MINUTE_FILES: "minute_archives",
    INDEX_FILES: "index_files",
}


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current daily bars. Dropping ``source`` enables the faster deduplication plan."""
    return current_bars(read_table(spark, data_dir, "daily_feed").drop("source"))


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current minute bars. Dropping ``source`` enables the faster deduplication plan."""
    return current_bars(read_table(spark, data_dir, "minute_feed").drop("source"))


def read_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current daily bars, partitioned by symbol."""
    return get_current_series(read_table(spark, data_dir, "daily_feed"))


def read_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current minute bars, partitioned by symbol and trade date."""
    return get_current_series(read_table(spark, data_dir, "minute_feed"))


def read_trading_calendar(spark: SparkSession, data_dir: str) -> TradingCalendar:
    """Build the trading calendar from the dates with at least one bar in the daily feed."""
    return TradingCalendar.of(
        read_table(spark, data_dir, "daily_feed").filter(has_partition_keys())
    )


def read_importable_files(
    spark: SparkSession, data_dir: str, kind: FileKind
) -> DataFrame:
    """Read the importable files in one import folder."""
    return get_current_files(read_table(spark, data_dir, DELIVERY_TABLES[kind]), kind)


def read_import_folders(
    spark: SparkSession, data_dir: str
) -> dict[FileKind, DataFrame]:
    """Read the importable files in all three import folders, keyed by file kind."""
    return {
        kind: read_importable_files(spark, data_dir, kind) for kind in DELIVERY_TABLES
    }


def symbol_file(spark: SparkSession, data_dir: str) -> str:
    """Write the staged symbol file lines as text to a temporary location and return its path."""
    location = new_temp_location(spark, "symbols")
    read_table(spark, data_dir, "universe_lines").select("line").write.text(location)
    return location


def in_two_loads(df: DataFrame, arrival_col: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into an earlier and a later batch at the approximate median of ``arrival_col``."""
    median = df.selectExpr(
        f"string(percentile_approx({arrival_col}, 0.5, 100))"
    ).first()[0]
    is_early = F.col(arrival_col) <= F.lit(median).cast(df.schema[arrival_col].dataType)
    return df.filter(is_early), df.filter(~is_early)


def split_into_loads(
    df: DataFrame, arrival_col: str, cutoffs: Sequence
) -> list[DataFrame]:
    """Split ``df`` into batches by ``arrival_col``. Cutoffs must be ascending; each starts a new batch (inclusive)."""
    bounds = (
        F.lit(str(cutoff)).cast(df.schema[arrival_col].dataType) for cutoff in cutoffs
    )
    batch_index = sum(
        ((F.col(arrival_col) >= bound).cast("int") for bound in bounds), F.lit(0)
    )
    return [df.filter(batch_index == i) for i in range(len(cutoffs) + 1)]
