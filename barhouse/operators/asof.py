"""As-of joins: enrich each row with the latest fact known for its symbol at that point in time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.times import micros_between
from barhouse.operators.lookup import join_lookup

# Time bucket width as a multiple of the tolerance, so that one fact in ten is replicated into the next bucket.
_TOLERANCES_PER_BUCKET = 10


def _fact_columns(facts: DataFrame) -> list[str]:
    return [name for name in facts.columns if name not in ("symbol", "known_at")]


def _forward_fill(df: DataFrame, facts: DataFrame, partition_by: str) -> DataFrame:
    """Forward-fill ``_fact`` from ``facts`` onto the rows of ``df``, ordered by ``_at`` in each window partition."""
    timeline = df.selectExpr("*", "true AS _is_row").unionByName(
        facts, allowMissingColumns=True
    )
    window = f"PARTITION BY {partition_by} ORDER BY _at, _is_row NULLS FIRST ROWS UNBOUNDED PRECEDING"
    filled = timeline.withColumn("_fact", F.expr(f"last(_fact, true) OVER ({window})"))
    return filled.filter("_is_row").drop("_is_row")


def asof_join_by_day(df: DataFrame, date_col: str, facts: DataFrame) -> DataFrame:
    """Join each row to its symbol's latest fact dated on or before ``date_col``, with unbounded lookback.

    ``facts`` must have one row per ``symbol`` and ``known_at`` date. The window runs over each symbol's distinct
    dates, so its size is bounded by the calendar, and the input rows only need an equi-join.
    """
    symbol_dates = df.selectExpr("symbol", f"{date_col} AS _at").distinct()
    fact_structs = facts.selectExpr(
        "symbol",
        "known_at AS _at",
        f"struct({', '.join(_fact_columns(facts))}) AS _fact",
    )
    effective_facts = _forward_fill(symbol_dates, fact_structs, "symbol").selectExpr(
        "symbol", f"_at AS {date_col}", "_fact.*"
    )
    return join_lookup(df, effective_facts, ["symbol", date_col], "left")


def asof_join_within(
    df: DataFrame, time_col: str, facts: DataFrame, seconds: int
) -> DataFrame:
    """Join each row to its symbol's latest fact at or before ``time_col``, if the fact is at most ``seconds`` old.

    ``facts`` must have one row per ``symbol`` and ``known_at`` timestamp. The tolerance allows partitioning by
    short time buckets, which distributes a skewed symbol across many tasks.
    """
    tolerance_micros = seconds * 1_000_000
    bucket_width = max(tolerance_micros, 1) * _TOLERANCES_PER_BUCKET
    fact_cols = _fact_columns(facts)
    origin = "TIMESTAMP_NTZ '0001-01-01'"
    bucketed = df.withColumn("_at", micros_between(origin, time_col)).selectExpr(
        "*", f"_at DIV {bucket_width} AS _bucket"
    )
    fact_structs = facts.withColumn(
        "_at", micros_between(origin, "known_at")
    ).selectExpr(
        "symbol",
        "_at",
        f"struct(_at, {', '.join(fact_cols)}) AS _fact",
        f"explode(sequence(_at DIV {bucket_width}, (_at + {tolerance_micros}) DIV {bucket_width})) AS _bucket",
    )
    fact_exprs = [
        f"IF(_at - _fact._at <= {tolerance_micros}, _fact.{name}, NULL) AS {name}"
        for name in fact_cols
    ]
    return _forward_fill(bucketed, fact_structs, "symbol, _bucket").selectExpr(
        *df.columns, *fact_exprs
    )
