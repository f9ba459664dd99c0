"""Extract current bars from a feed that retains every version of a bar with an increasing ``seq``.

``current_bars`` is the general-purpose option. ``get_current_series`` and ``deduplicate_skewed_symbols`` save a
shuffle when the downstream step already shuffles by series or by partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import BAR_KEY
from barhouse.functions.symbols import exchange_of, has_exchange
from barhouse.operators.latest import latest_per_key
from barhouse.operators.sizing import is_in_keys, listed_keys

# These row counts far exceed the days in a month or the minutes in a day, so a series only reaches them
# if its bars were resent many times.
DAILY_SKEW_THRESHOLD = 2_000
MINUTE_SKEW_THRESHOLD = 2_000


def has_partition_keys() -> Column:
    """Return a predicate for bars that have the time and exchange needed to assign a lake partition."""
    return F.expr("time IS NOT NULL AND symbol IS NOT NULL") & has_exchange("symbol")


def is_intraday(bars: DataFrame) -> bool:
    """Return whether the ``time`` column is a timestamp rather than a date."""
    return dict(bars.dtypes)["time"] != "date"


def current_bars(feed: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the highest-``seq`` version of each bar that has partition keys, adding its ``exchange``."""
    bars = latest_per_key(
        feed.filter(has_partition_keys()), BAR_KEY, ["seq"], *aggregates
    )
    return bars.withColumn("exchange", exchange_of("symbol"))


def count_series_rows(feed: DataFrame) -> DataFrame:
    """Return the row ``count`` per symbol and day (month for daily bars), flagging skewed series as ``is_crowded``."""
    period = "trunc(time, 'MONTH')"
    skew_threshold = DAILY_SKEW_THRESHOLD
    if is_intraday(feed):
        period = "date(time)"
        skew_threshold = MINUTE_SKEW_THRESHOLD
    return (
        feed.groupBy("symbol", F.expr(f"{period} AS time"))
        .count()
        .selectExpr("*", f"count > {skew_threshold} AS is_crowded")
    )


def split_skewed_symbols(
    feed: DataFrame, skewed_symbols: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows that have partition keys into (non-skewed, skewed), by whether their symbol has a skewed series.

    Unless ``skewed_symbols`` is provided, skew is detected eagerly with a cheap count over two columns.
    If there are too many skewed symbols to collect, all symbols are treated as skewed.
    """
    skewed_symbols = (
        count_series_rows(feed).filter("is_crowded")
        if skewed_symbols is None
        else skewed_symbols
    )
    valid_df = feed.filter(has_partition_keys())
    skewed_keys = listed_keys(skewed_symbols, ["symbol"])
    is_skewed = (
        F.lit(True) if skewed_keys is None else is_in_keys(["symbol"], skewed_keys)
    )
    return valid_df.filter(~is_skewed), valid_df.filter(is_skewed)


def deduplicate_skewed_symbols(
    feed: DataFrame, skewed_symbols: DataFrame | None = None
) -> DataFrame:
    """Return the rows that have partition keys, deduplicating skewed symbols to the latest version of each bar.

    All other rows, including superseded versions, pass through without a shuffle. The result can be grouped by
    series or partition without overloading a task.
    """
    non_skewed_df, skewed_df = split_skewed_symbols(feed, skewed_symbols)
    return non_skewed_df.unionByName(latest_per_key(skewed_df, BAR_KEY, ["seq"]))


def get_current_series(feed: DataFrame) -> DataFrame:
    """Return current bars partitioned and sorted by series, so per-series windows and aggregates need no shuffle.

    A series is a symbol's daily bars, or its minute bars for one ``trade_date``.
    """
    bars = deduplicate_skewed_symbols(feed)
    partition_by = "symbol"
    if is_intraday(feed):
        bars = bars.selectExpr("*", "date(time) AS trade_date")
        partition_by = "symbol, trade_date"
    with_next_time = bars.selectExpr(
        "*",
        f"lead(time) OVER (PARTITION BY {partition_by} ORDER BY time, seq) AS _next",
    )
    return (
        with_next_time.filter("_next IS DISTINCT FROM time")
        .drop("_next")
        .withColumn("exchange", exchange_of("symbol"))
    )
