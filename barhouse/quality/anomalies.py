"""Score and rank bars that pass validation but are outliers for their symbol and source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import MEASURES
from barhouse.functions.numbers import finite_columns
from barhouse.operators.feeds import is_intraday
from barhouse.operators.lookup import join_lookup
from barhouse.operators.ordering import with_position
from barhouse.quality.validation import BAR_RULES, DAILY_RULES, HAS_MISSING_MEASURE
from barhouse.workspace import checkpointed

# Log-scale features for detecting vendor errors: a price that reverts on the next bar, an outlying
# high or low, and a volume in the wrong unit. A spike is how far a value lies beyond both its neighbours.
_SPIKE_TEMPLATE = "greatest({0} - greatest(before.{0}, after.{0}), least(before.{0}, after.{0}) - {0}, 0)"
ANOMALY_FEATURES = {
    "price_spike": _SPIKE_TEMPLATE.format("price"),
    "stray_extreme": "ln(greatest(high / greatest(open, close), least(open, close) / low))",
    "volume_spike": _SPIKE_TEMPLATE.format("size"),
}

# A feature's baseline is its 90th percentile. Each symbol's baseline is shrunk towards its source's, with a
# prior weight of _PRIOR_BARS bars, so that a short history can't inflate the scores of normal bars.
_BASELINE_QUANTILE = 0.9
_PRIOR_BARS = 50
_MIN_SCALE = 1e-4

# The features of correct bars rarely reach this multiple of their baseline.
ANOMALY_THRESHOLD = 6.0


def _compute_features(bars: DataFrame) -> DataFrame:
    partition_by, rules, limit_cols = "symbol", DAILY_RULES, ("high_limit", "low_limit")
    if is_intraday(bars):
        partition_by, rules, limit_cols = "symbol, trade_date", BAR_RULES, ()
    is_invalid = " OR ".join([HAS_MISSING_MEASURE, *rules.values()])
    valid_bars = bars.withColumns(finite_columns(*MEASURES, *limit_cols)).filter(
        f"({is_invalid}) IS NOT TRUE AND volume > 0"
    )
    log_scaled = valid_bars.fillna("unknown", "source").selectExpr(
        "*", "ln(close) AS price", "ln(volume) AS size"
    )

    def build_lead_expr(offset: int) -> str:
        return f"lead(struct(price, size), {offset}) OVER (PARTITION BY {partition_by} ORDER BY time)"

    # The first and last bars of a series have neighbours on one side only, so use the nearest two on that side.
    with_neighbours = log_scaled.selectExpr(
        "*",
        f"coalesce({build_lead_expr(-1)}, {build_lead_expr(2)}) AS before",
        f"coalesce({build_lead_expr(1)}, {build_lead_expr(-2)}) AS after",
    )
    feature_exprs = [f"{expr} AS {name}" for name, expr in ANOMALY_FEATURES.items()]
    return with_neighbours.selectExpr(
        "symbol", "time", "source", "close", "volume", *feature_exprs
    )


def _compute_baselines(features: DataFrame) -> DataFrame:
    per_symbol = features.groupBy("symbol", "source").agg(
        F.expr("count(*) AS n"),
        *(
            F.expr(f"percentile_approx({name}, {_BASELINE_QUANTILE}, 200) AS {name}")
            for name in ANOMALY_FEATURES
        ),
    )
    per_symbol = checkpointed(per_symbol)
    per_source = per_symbol.groupBy("source").agg(
        *(
            F.expr(f"sum(n * {name}) / sum(n) AS pooled_{name}")
            for name in ANOMALY_FEATURES
        )
    )
    shrinkage_template = (
        f"(n * {{0}} + {_PRIOR_BARS} * pooled_{{0}}) / (n + {_PRIOR_BARS})"
    )
    baseline_exprs = [
        f"greatest({shrinkage_template.format(name)}, {_MIN_SCALE}) AS usual_{name}"
        for name in ANOMALY_FEATURES
    ]
    return join_lookup(per_symbol, per_source, ["source"]).selectExpr(
        "symbol", "source", *baseline_exprs
    )


def score_bars(bars: DataFrame) -> DataFrame:
    """Compute an anomaly ``score`` and ``reason`` for each valid daily or intraday bar with positive volume.

    The score is the highest ratio of a feature to its baseline, and the reason is that feature's name.
    """
    features = checkpointed(_compute_features(bars))
    score_exprs = ", ".join(
        f"struct({name} / usual_{name} AS score, '{name}' AS reason)"
        for name in ANOMALY_FEATURES
    )
    with_baselines = join_lookup(
        features, _compute_baselines(features), ["symbol", "source"]
    )
    scored = with_baselines.selectExpr("*", f"greatest({score_exprs}) AS worst")
    return scored.selectExpr(
        "symbol",
        "CAST(time AS TIMESTAMP_NTZ) AS time",
        "source",
        "close",
        "volume",
        "worst.*",
    )


def rank_anomalies(
    scored: DataFrame, dataset: str, min_score: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return bars scoring at least ``min_score``, with a ``dataset`` label and a ``position`` by descending score."""
    anomalies = scored.filter(F.col("score") >= min_score).selectExpr(
        "*", "-score AS trust"
    )
    ranked = with_position(anomalies, ["trust", "symbol", "time"])
    return ranked.select(F.lit(dataset).alias("dataset"), "position", *scored.columns)
