"""Compute minimum covariance determinant (MCD) estimates for many groups at once, without sampling.

Uses the concentration steps (C-steps) of Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance
Determinant Estimator": keep the fraction of a group closest to its current estimate, then refit on that subset. Each
step is one aggregation. Rows are pre-aggregated into narrow distance bins (the ``shell`` column), so a group of any
size reaches its task as a few hundred rows. The bin that straddles the cutoff is weighted proportionally.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.operators.lookup import join_lookup
from barhouse.workspace import stored

_SHELLS_PER_LOG_UNIT = 64
_IQR_PER_SIGMA = 1.349
_ESTIMATE_SCHEMA = """group string, size long, centre array<double>, covariance array<double>, whitening array<double>,
               log_determinant double, gain double"""


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, max(value, 1e-300) / 2
    log_terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1)
        for k in range(int(value) + 60)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance between a row's ``vector`` and the estimate joined to it."""
    deviations = [
        f"(vector[{column}] - centre[{column}])" for column in range(dimensions)
    ]
    whitened_terms = (
        " + ".join(
            f"whitening[{row * dimensions + column}] * {deviations[column]}"
            for column in range(row + 1)
        )
        for row in range(dimensions)
    )
    return F.expr(" + ".join(f"pow({term}, 2)" for term in whitened_terms))


def robust_estimates(
    df: DataFrame,
    std_floors: list[float],
    support: float = 0.75,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return the size, centre, covariance and whitening matrix of ``vector`` for each ``group`` (a non-null string).

    Each estimate uses the ``support`` fraction of its group and is rescaled to be consistent for normal data. The
    squared ``std_floors`` are added to the variances, so the covariance is invertible even for constant columns and
    tiny groups. Iteration starts from medians and quartiles, and a group converges once its log determinant decreases
    by less than ``tolerance``. The floors bound the determinant from below, which guarantees convergence.
    """
    if not 0.5 <= support < 1 or min(tolerance, *std_floors) <= 0:
        raise ValueError(
            "support must be at least 0.5 and below 1, and tolerance and floors above 0"
        )
    dimensions = len(std_floors)
    index_pairs = list(combinations_with_replacement(range(dimensions), 2))
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )

    def run_c_step(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("shell")
        counts = bins["count"].to_numpy()
        sums = (
            bins["sums"].combine_chunks().flatten().to_numpy().reshape(len(counts), -1)
        )
        support_size = math.ceil(support * counts.sum())
        moments = (
            np.clip((support_size - np.cumsum(counts)) / counts + 1, 0, 1)
            @ sums
            / support_size
        )
        centre = moments[:dimensions]
        second_moments = np.zeros((dimensions, dimensions))
        second_moments[np.triu_indices(dimensions)] = moments[dimensions:]
        scatter = (
            second_moments + np.triu(second_moments, 1).T - np.outer(centre, centre)
        )
        covariance = consistency_factor * scatter + np.diag(np.square(std_floors))
        cholesky_factor = np.linalg.cholesky(covariance)
        log_determinant = 2 * np.log(np.diag(cholesky_factor)).sum()
        return pa.table(
            {
                "group": bins["group"][:1],
                "size": [counts.sum()],
                "centre": [centre],
                "covariance": [covariance.ravel()],
                "whitening": [np.linalg.inv(cholesky_factor).ravel()],
                "log_determinant": [log_determinant],
                "gain": [bins["log_determinant"][0].as_py() - log_determinant],
            }
        )

    terms = [f"vector[{i}]" for i in range(dimensions)] + [
        f"vector[{i}] * vector[{j}]" for i, j in index_pairs
    ]
    sums = F.array(*(F.expr(f"sum({term})") for term in terms)).alias("sums")
    distance_bin = F.floor(
        F.log1p(squared_mahalanobis_distance(dimensions)) * _SHELLS_PER_LOG_UNIT
    ).alias("shell")
    estimates = unconverged = _starts(df, std_floors)
    while True:
        joined = join_lookup(df, unconverged, ["group"], is_stored=True)
        bins = joined.groupBy("group", "log_determinant", distance_bin).agg(
            F.count("*").alias("count"), sums
        )
        updated = bins.groupBy("group").applyInArrow(run_c_step, _ESTIMATE_SCHEMA)
        estimates = stored(
            updated.unionByName(estimates.filter(F.col("gain") < tolerance)),
            "robust-estimates",
        )
        unconverged = estimates.filter(F.col("gain") >= tolerance)
        if unconverged.isEmpty():
            return estimates.drop("gain")


def shrink_to_families(
    estimates: DataFrame, family: Column, dimensions: int, half_weight_size: float
) -> DataFrame:
    """Shrink ``robust_estimates`` output towards each ``family``'s pooled estimate. Smaller groups shrink more.

    A group of n rows gives its own centre and covariance a weight (``trust``) of n^2 / (n^2 + ``half_weight_size``^2).
    The pooled estimate is the mean over the family's groups, weighted by size * trust / covariance ellipsoid volume, so
    a small group inflated by an outlier has negligible influence. Returns each group's centre and whitening matrix.
    """
    group_weight = F.expr(f"pow(size, 2) / (pow(size, 2) + pow({half_weight_size}, 2))")
    groups = estimates.withColumns({"family": family, "trust": group_weight})
    weight = "size * trust * exp(-log_determinant / 2)"
    pooled_means = (
        F.array(
            *(
                F.expr(f"sum({weight} * {name}[{i}]) / sum({weight})")
                for i in range(size)
            )
        ).alias(f"common_{name}")
        for name, size in (("centre", dimensions), ("covariance", dimensions**2))
    )

    def shrink(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_weights = batch["trust"].to_numpy()[:, None]
            shrunk = {}
            for name in ("centre", "covariance"):
                raw, pooled = (
                    batch[n].flatten().to_numpy().reshape(len(batch), -1)
                    for n in (name, f"common_{name}")
                )
                shrunk[name] = group_weights * raw + (1 - group_weights) * pooled
            cholesky_factors = np.linalg.cholesky(
                shrunk["covariance"].reshape(-1, dimensions, dimensions)
            )
            whitening = np.linalg.inv(cholesky_factors).reshape(len(batch), -1)
            yield pa.record_batch(
                {
                    "group": batch["group"],
                    "centre": [*shrunk["centre"]],
                    "whitening": [*whitening],
                }
            )

    joined = join_lookup(
        groups, groups.groupBy("family").agg(*pooled_means), ["family"]
    )
    return stored(
        joined.mapInArrow(
            shrink, "group string, centre array<double>, whitening array<double>"
        ),
        "shrunk",
    )


def _starts(df: DataFrame, std_floors: list[float]) -> DataFrame:
    columns = range(len(std_floors))
    quartiles = df.groupBy("group").agg(
        F.count("*").alias("size"),
        *(
            F.percentile_approx(F.col("vector")[i], [0.25, 0.5, 0.75], 1000).alias(
                f"q{i}"
            )
            for i in columns
        ),
    )
    inverse_scales = [
        f"1 / hypot((q{i}[2] - q{i}[0]) / {_IQR_PER_SIGMA}, {std_floors[i]})"
        for i in columns
    ]
    whitening = ", ".join(
        inverse_scales[i] if i == j else "0" for i in columns for j in columns
    )
    initial_estimates = quartiles.selectExpr(
        "group",
        "size",
        f"array({', '.join(f'q{i}[1]' for i in columns)}) AS centre",
        "CAST(NULL AS ARRAY<DOUBLE>) AS covariance",
        f"array({whitening}) AS whitening",
        "double('inf') AS log_determinant",
        "double('inf') AS gain",
    )
    return stored(initial_estimates, "robust-starts")
