"""Cluster intraday volume profiles with k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.analytics.intraday import session_bars
from barhouse.functions.numbers import finite_columns
from barhouse.functions.sessions import SESSION_MINUTES
from barhouse.workspace import checkpointed

BLOCK_MINUTES = 30
SHARE_COLUMNS = tuple(
    f"share_{block + 1}" for block in range(SESSION_MINUTES // BLOCK_MINUTES)
)

# k-means can converge to a poor local optimum, so it is rerun with a new seed until the training cost
# is at most this fraction of the total sum of squares, or the run limit is reached.
_EARLY_STOP_THRESHOLD = 0.5
_MAX_KMEANS_RUNS = 5


def compute_volume_shares(bars: DataFrame, min_bars: int = 200) -> DataFrame:
    """Compute each half hour's share of daily volume (``SHARE_COLUMNS``) for days with at least ``min_bars`` bars."""
    valid_bars = (
        session_bars(bars).withColumns(finite_columns("volume")).filter("volume >= 0")
    )
    share_exprs = [
        F.expr(
            f"try_divide(sum(IF((minute_no - 1) DIV {BLOCK_MINUTES} = {block}, volume, 0)), sum(volume)) AS {name}"
        )
        for block, name in enumerate(SHARE_COLUMNS)
    ]
    is_usable = F.expr(f"count(*) >= {min_bars} AND sum(volume) > 0 AS usable")
    return (
        valid_bars.groupBy("symbol", "trade_date")
        .agg(*share_exprs, is_usable)
        .filter("usable")
        .drop("usable")
    )


def cluster_volume_shares(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Fit k-means on all daily volume profiles and add each day's ``cluster`` label."""
    profiles = checkpointed(profiles)
    num_clusters = len(profiles.select(*SHARE_COLUMNS).distinct().take(num_clusters))
    if num_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    total_sum_of_squares = profiles.selectExpr(
        f"count(*) * ({' + '.join(f'var_pop({name})' for name in SHARE_COLUMNS)})"
    ).first()[0]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    best_model: KMeansModel | None = None
    for seed in range(_MAX_KMEANS_RUNS):
        model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster").fit(
            features_df
        )
        if (
            best_model is None
            or model.summary.trainingCost < best_model.summary.trainingCost
        ):
            best_model = model
        if (
            best_model.summary.trainingCost
            <= _EARLY_STOP_THRESHOLD * total_sum_of_squares
        ):
            break
    return best_model.transform(features_df).drop("features")
