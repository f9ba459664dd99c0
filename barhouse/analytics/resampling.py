"""Resample bars to longer intervals. Intraday bars are labelled by end time: 09:31 to 09:35 become 09:35."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.analytics.intraday import session_bars
from barhouse.analytics.returns import drop_paused_bars
from barhouse.errors import require_positive
from barhouse.functions.bars import MEASURES, ohlcv_aggregates
from barhouse.functions.numbers import finite_columns
from barhouse.functions.times import bucket_end

PERIODS = ("week", "month", "quarter", "year")


def resample_minutes(bars: DataFrame, minutes: int, *aggregates: Column) -> DataFrame:
    """Resample bars to an interval of ``minutes``, adding the input ``bar_count`` and any extra ``aggregates``."""
    return downsample_bars(
        bars.withColumns(finite_columns(*MEASURES) | {"bar_count": F.lit(1)}),
        minutes,
        *aggregates,
    )


def downsample_bars(bars: DataFrame, minutes: int, *aggregates: Column) -> DataFrame:
    """Downsample already resampled bars. ``minutes`` must be a multiple of the input interval."""
    require_positive(minutes=minutes)
    buckets = bars.groupBy("symbol", bucket_end("time", minutes).alias("bucket"))
    downsampled = buckets.agg(
        *ohlcv_aggregates(), F.expr("sum(bar_count) AS bar_count"), *aggregates
    )
    return downsampled.withColumnRenamed("bucket", "time")


def rollup_to_days(minute_bars: DataFrame) -> DataFrame:
    """Aggregate in-session minute bars to daily bars, including when the high and low were first reached."""
    bars = session_bars(minute_bars).withColumns(finite_columns(*MEASURES))
    return bars.groupBy("symbol", "trade_date").agg(
        *ohlcv_aggregates(),
        F.expr("IF(sum(volume) > 0, sum(amount) / sum(volume), NULL) AS vwap"),
        F.expr("min(IF(high IS NULL, NULL, struct(-high, time))).time AS high_time"),
        F.expr("min(IF(low IS NULL, NULL, struct(low, time))).time AS low_time"),
        F.expr("count(*) AS bar_count"),
    )


def resample_days(daily_bars: DataFrame, period: str) -> DataFrame:
    """Resample daily bars to unadjusted bars per calendar period, excluding paused days. Weeks start on Monday."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    bars = drop_paused_bars(daily_bars).withColumns(finite_columns(*MEASURES))
    return bars.groupBy(
        "symbol", F.expr(f"trunc(time, '{period}') AS period_start")
    ).agg(
        F.expr("min(time) AS first_date"),
        F.expr("max(time) AS last_date"),
        *ohlcv_aggregates(),
        F.expr("count(*) AS bar_count"),
    )
