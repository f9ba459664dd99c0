"""Forecast each stock's next volume from its own history."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.analytics.returns import SYMBOL_WINDOW, drop_paused_bars
from barhouse.functions.numbers import finite_columns
from barhouse.workspace import checkpointed

LAGS = 5

# Features are centred on `level`, the median of the last five log volumes, so one model fits both
# large and small stocks. They are clipped to limit the effect of volume outliers on the forecast.
_FEATURES = [
    f"greatest(-2, least(2, {feature} - level))"
    for feature in (
        *(f"recent[{lag}]" for lag in range(LAGS)),
        "month_mean",
        "lifetime_mean",
    )
]


def build_volume_features(bars: DataFrame) -> DataFrame:
    """Build lagged features and the log-volume target ``actual`` for traded bars with at least five prior bars."""
    traded_bars = (
        drop_paused_bars(bars)
        .withColumns(finite_columns("volume"))
        .filter("volume > 0")
    )
    lags = ", ".join(
        f"lag(actual, {lag}) OVER ({SYMBOL_WINDOW})" for lag in range(1, LAGS + 1)
    )
    features = traded_bars.selectExpr(
        "symbol", "time", "ln(volume) AS actual"
    ).selectExpr(
        "*",
        f"array({lags}) AS recent",
        f"avg(actual) OVER ({SYMBOL_WINDOW} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS month_mean",
        f"avg(actual) OVER ({SYMBOL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lifetime_mean",
    )
    samples = features.filter(f"recent[{LAGS - 1}] IS NOT NULL")
    return samples.selectExpr("*", f"sort_array(recent)[{LAGS // 2}] AS level")


def forecast_volume(bars: DataFrame, cutoff_date: date) -> DataFrame:
    """Fit a ridge regression on samples before ``cutoff_date`` and predict log volume from that date onward.

    ``baseline`` is the naive forecast: the previous log volume. If the training set is empty, the
    prediction falls back to the median of the last five log volumes.
    """
    samples = checkpointed(build_volume_features(bars))
    training_samples = samples.filter(f"time < DATE '{cutoff_date}'")
    terms = ["level"]
    if sample_count := training_samples.count():
        training_data = training_samples.select(
            array_to_vector(F.expr(f"array({', '.join(_FEATURES)})")).alias("features"),
            F.expr("actual - level AS label"),
        )
        weights = _fit_ridge_regression(training_data, sample_count)
        terms += [
            f"{weight:.17e} * {feature}"
            for weight, feature in zip(weights, ["1", *_FEATURES])
        ]
    return samples.filter(f"time >= DATE '{cutoff_date}'").selectExpr(
        "symbol",
        "time",
        "actual",
        "recent[0] AS baseline",
        f"{' + '.join(terms)} AS predicted",
    )


def _fit_ridge_regression(training_data: DataFrame, sample_count: int) -> list[float]:
    # Weight the penalty as one sample per feature, so it regularizes small training sets and barely affects large ones.
    model = LinearRegression(
        solver="normal", regParam=len(_FEATURES) / sample_count
    ).fit(training_data)
    return [model.intercept, *model.coefficients]
