"""Sector membership history and sector returns. ``snapshots`` come from ``sources.sectors``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.analytics.returns import compute_daily_returns
from barhouse.functions.numbers import finite_columns
from barhouse.operators.lookup import join_lookup
from barhouse.operators.trading_days import TradingCalendar
from barhouse.workspace import checkpointed

_SNAPSHOT_KEY = ["sector_name", "snapshot_date"]


def _with_next_date(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot, with the date of the sector's next snapshot."""
    snapshot_dates = snapshots.select(_SNAPSHOT_KEY).distinct()
    return snapshot_dates.selectExpr(
        "*",
        "lead(snapshot_date) OVER (PARTITION BY sector_name ORDER BY snapshot_date) AS next_date",
    )


def find_membership_changes(snapshots: DataFrame) -> DataFrame:
    """Find the codes ``added`` to or ``removed`` from a sector between consecutive snapshots."""
    snapshots = checkpointed(snapshots)
    snapshot_pairs = _with_next_date(snapshots).filter("next_date IS NOT NULL")
    unpivoted_pairs = snapshot_pairs.selectExpr(
        "sector_name",
        "snapshot_date AS previous_date",
        "next_date",
        "stack(2, snapshot_date, 'removed', next_date, 'added') AS (side_date, change)",
    ).withColumnRenamed("side_date", "snapshot_date")
    memberships = join_lookup(
        snapshots.filter("code IS NOT NULL"), unpivoted_pairs, _SNAPSHOT_KEY
    )
    membership_counts = memberships.groupBy(
        "sector_name", "next_date", "code", "previous_date"
    ).agg(F.expr("count(*) AS sides"), F.expr("bool_or(change = 'added') AS added"))
    return membership_counts.filter("sides = 1").selectExpr(
        "sector_name",
        "next_date AS snapshot_date",
        "code",
        "IF(added, 'added', 'removed') AS change",
        "previous_date",
    )


def compute_sector_returns(
    bars: DataFrame, snapshots: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Compute equal-weighted and amount-weighted daily sector returns, using the latest snapshot as of each day.

    Members are joined to bars on symbol and month, so the whole-market sector does not skew the join.
    """
    snapshots = checkpointed(snapshots)
    intervals = _with_next_date(snapshots).withColumn(
        "days", calendar.days_between("snapshot_date", "next_date")
    )
    intervals = intervals.selectExpr(
        "* EXCEPT (days)",
        "array_distinct(transform(days, d -> trunc(d, 'MONTH'))) AS months",
    )
    members = join_lookup(snapshots, intervals, _SNAPSHOT_KEY).selectExpr(
        *_SNAPSHOT_KEY, "next_date", "code AS symbol", "explode(months) AS month"
    )
    returns = (
        compute_daily_returns(bars)
        .withColumns(finite_columns("amount"))
        .selectExpr(
            "symbol",
            "time",
            "trunc(time, 'MONTH') AS month",
            "day_return",
            "IF(amount > 0, amount, NULL) AS weight",
        )
    )
    return (
        returns.join(members, ["symbol", "month"])
        .filter("time >= snapshot_date AND (next_date IS NULL OR time < next_date)")
        .groupBy("sector_name", "time")
        .agg(
            F.expr("count(*) AS member_count"),
            F.expr("avg(day_return) AS mean_return"),
            F.expr("sum(day_return * weight) / sum(weight) AS weighted_return"),
        )
    )
