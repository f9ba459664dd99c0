"""Revision history and point-in-time queries over the bar versions in a feed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import BAR_KEY, MEASURES
from barhouse.functions.numbers import finite_columns
from barhouse.functions.symbols import exchange_of
from barhouse.operators.feeds import (
    current_bars,
    has_partition_keys,
    split_skewed_symbols,
)
from barhouse.operators.latest import latest_per_key
from barhouse.operators.ordering import with_previous


def get_bars_with_version_counts(feed: DataFrame) -> DataFrame:
    """Return the current bars with their number of distinct ``versions`` and their ``first_ingested_at``.

    Versions of unskewed symbols are sorted after a single shuffle. Those of skewed symbols stay distributed
    and are counted with a two-stage aggregation.
    """
    unskewed, skewed = split_skewed_symbols(feed)
    window = "OVER (PARTITION BY symbol, time ORDER BY seq)"
    ranked = unskewed.selectExpr(
        "*",
        f"min(ingested_at) {window} AS first_ingested_at",
        f"bigint(dense_rank() {window}) AS versions",
        f"lead(seq) {window} IS NULL AS is_last",
    )
    latest = (
        ranked.filter("is_last")
        .drop("is_last")
        .withColumn("exchange", exchange_of("symbol"))
    )
    aggregates = F.expr("min(ingested_at) AS first_ingested_at"), F.expr(
        "count(DISTINCT seq) AS versions"
    )
    return latest.unionByName(current_bars(skewed, *aggregates))


def build_revision_log(feed: DataFrame) -> DataFrame:
    """Return one row for each measure that changed between consecutive versions of a bar.

    Unskewed symbols use one window partition per bar. Versions of skewed symbols are sorted in chunks.
    """
    versions = feed.withColumns(finite_columns(*MEASURES)).select(
        *BAR_KEY, "seq", *MEASURES, "source", "ingested_at"
    )
    unskewed, skewed = split_skewed_symbols(versions)
    lag_cols = ["seq", *MEASURES]
    lagged = unskewed.selectExpr(
        "*",
        f"lag(struct({', '.join(lag_cols)})) OVER (PARTITION BY symbol, time ORDER BY seq) AS previous",
    )
    if not skewed.isEmpty():
        lagged = lagged.unionByName(with_previous(skewed, BAR_KEY, ["seq"], lag_cols))
    revisions = lagged.filter("previous IS NOT NULL")
    stack_args = ", ".join(f"'{name}', previous.{name}, {name}" for name in MEASURES)
    unpivoted = revisions.selectExpr(
        "*", f"stack({len(MEASURES)}, {stack_args}) AS (field, old_value, new_value)"
    )
    return unpivoted.filter("old_value IS DISTINCT FROM new_value").selectExpr(
        "seq",
        "field",
        *BAR_KEY,
        "previous.seq AS previous_seq",
        "old_value",
        "new_value",
        "source",
        "ingested_at",
    )


def get_bars_as_of(feed: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the bars at ``as_of``, each with its count of ``later_versions``."""
    known_seq_expr = (
        f"IF(ingested_at <= TIMESTAMP_NTZ '{as_of}', seq, NULL) AS known_seq"
    )
    versions = feed.filter(has_partition_keys()).selectExpr("*", known_seq_expr)
    bars = latest_per_key(
        versions,
        BAR_KEY,
        ["known_seq"],
        F.expr("count_if(known_seq IS NULL) AS later_versions"),
    )
    return bars.filter("known_seq IS NOT NULL").drop("known_seq")
