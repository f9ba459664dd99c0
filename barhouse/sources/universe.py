"""Load the symbol universe: the sorted symbols that a sync fetches, each with a 1-based ``position``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.errors import EmptyInputError
from barhouse.functions.symbols import is_a_share
from barhouse.functions.text import trimmed
from barhouse.operators.ordering import with_position_and_count
from barhouse.sources.sectors import WHOLE_MARKET_SECTOR, read_sector_codes


def read_symbol_file(spark: SparkSession, location: str) -> DataFrame:
    """Read distinct, trimmed symbols and their ``line_count`` from a text file, skipping blank and ``#`` lines."""
    lines = spark.read.text(location, lineSep="\n").select(
        trimmed("value").alias("symbol")
    )
    symbols = lines.filter("symbol <> '' AND NOT startswith(symbol, '#')")
    return _sort_universe(
        symbols.groupBy("symbol").agg(F.expr("count(*) AS line_count")), location
    )


def discover_symbols(sector_replies: DataFrame) -> DataFrame:
    """Return the whole-market sector's A-share codes, unnormalized, with ``first_seen`` and ``last_seen`` dates."""
    codes = read_sector_codes(
        sector_replies.filter(F.col("sector_name") == WHOLE_MARKET_SECTOR)
    ).filter(is_a_share("code"))
    symbols = codes.groupBy(F.expr("code AS symbol")).agg(
        F.expr("min(snapshot_date) AS first_seen"),
        F.expr("max(snapshot_date) AS last_seen"),
    )
    return _sort_universe(symbols, f"sector {WHOLE_MARKET_SECTOR}")


def _sort_universe(symbols: DataFrame, source_name: str) -> DataFrame:
    universe, count = with_position_and_count(symbols, ["symbol"])
    if not count:
        raise EmptyInputError(f"{source_name} holds no symbols")
    return universe
