"""Reconcile bars from different ingestion paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.analytics.resampling import rollup_to_days
from barhouse.functions.bars import BAR_KEY, HALF_TICK, MEASURES, PRICES
from barhouse.functions.numbers import finite_columns
from barhouse.functions.sessions import SESSION_MINUTES
from barhouse.operators.latest import latest_per_key
from barhouse.sources.deliveries import MINUTE_FILES

_VOLUME_TOLERANCE = 0.5


def _pack_measures(bars: DataFrame, alias: str) -> DataFrame:
    return bars.withColumns(finite_columns(*MEASURES)).selectExpr(
        *BAR_KEY, f"struct({', '.join(MEASURES)}) AS {alias}"
    )


def reconcile_minutes_with_daily(
    minute_bars: DataFrame, daily_bars: DataFrame
) -> DataFrame:
    """Check that each day's session bars roll up to its daily bar.

    ``status`` is ``no_daily``, ``incomplete`` if minutes are missing, and otherwise ``match`` or ``mismatch``.
    """
    daily = _pack_measures(daily_bars, "daily").withColumnRenamed("time", "trade_date")
    prices_match = " AND ".join(
        f"abs({name} - daily.{name}) <= {HALF_TICK}" for name in PRICES
    )
    return (
        rollup_to_days(minute_bars)
        .join(daily, ["symbol", "trade_date"], "left")
        .selectExpr(
            "symbol",
            "trade_date",
            f"""CASE WHEN daily IS NULL THEN 'no_daily'
                     WHEN bar_count < {SESSION_MINUTES} THEN 'incomplete'
                     WHEN {prices_match} AND abs(volume - daily.volume) <= {_VOLUME_TOLERANCE} THEN 'match'
                     ELSE 'mismatch' END AS status""",
            "bar_count AS minute_bars",
            "close AS minute_close",
            "daily.close AS daily_close",
            "volume AS minute_volume",
            "daily.volume AS daily_volume",
        )
    )


def reconcile_api_with_archives(
    api_bars: DataFrame, archive_bars: DataFrame
) -> DataFrame:
    """Full outer join the API and archive daily bars, returning each bar's ``status`` and ``differing`` measures."""
    joined = _pack_measures(api_bars, "api").join(
        _pack_measures(archive_bars, "archive"), list(BAR_KEY), "full"
    )
    diff_exprs = ", ".join(
        f"""IF(coalesce(abs(api.{name} - archive.{name}) > {HALF_TICK}, api.{name} IS DISTINCT FROM archive.{name}),
               '{name}', NULL)"""
        for name in MEASURES
    )
    compared = joined.selectExpr(
        "*",
        f"IF(api IS NULL OR archive IS NULL, NULL, nullif(concat_ws(',', {diff_exprs}), '')) AS differing",
    )
    return compared.selectExpr(
        *BAR_KEY,
        """CASE WHEN archive IS NULL THEN 'api_only' WHEN api IS NULL THEN 'archive_only'
                WHEN differing IS NULL THEN 'same' ELSE 'differs' END AS status""",
        "differing",
        "api.close AS api_close",
        "archive.close AS archive_close",
    )


def merge_archive_bars(archive_bars: DataFrame) -> DataFrame:
    """Deduplicate per-archive minute bars by symbol and time, keeping the latest delivery.

    ``archive_count`` is the number of archives that contain the bar, and ``conflicting`` is true if they
    differ on a price or the volume.
    """
    ohlcv_struct = f"struct({', '.join(PRICES)}, volume)"
    return latest_per_key(
        archive_bars,
        BAR_KEY,
        ["file_id", "path"],
        F.expr("count(*) AS archive_count"),
        F.expr(f"min({ohlcv_struct}) < max({ohlcv_struct}) AS conflicting"),
    )


def diff_archive_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of the per-archive minute table, counting rows before, after and changed per partition."""
    partition_cols = ["path", "trade_date", "exchange"]
    old, new = (
        snapshot.selectExpr(
            *partition_cols,
            *BAR_KEY,
            f"struct({', '.join(MINUTE_FILES.measures)}) AS {alias}",
        )
        for snapshot, alias in ((before, "old"), (after, "new"))
    )
    return (
        old.join(new, [*partition_cols, *BAR_KEY], "full")
        .groupBy(partition_cols)
        .agg(
            F.expr("count(old) AS rows_before"),
            F.expr("count(new) AS rows_after"),
            F.expr("count_if(old <> new) AS rows_changed"),
        )
    )
