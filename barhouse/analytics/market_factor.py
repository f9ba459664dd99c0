"""The dominant common factor of daily returns, and each stock's exposure to it."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.analytics.correlation_tiles import to_dense_matrix
from barhouse.analytics.returns import compute_daily_returns
from barhouse.workspace import checkpointed

BASIS_VECTORS = 256
_TOLERANCE = 1e-10
_MAX_ITERATIONS = 200
_SYMBOLS_PER_BLOCK = 1_000


def compute_factor_loadings(
    bars: DataFrame, max_return: float = 0.35, basis_vectors: int = BASIS_VECTORS
) -> DataFrame:
    """Compute each symbol's ``loading`` on the leading singular vector of centred returns.

    ``explained`` is the explained variance ratio. Absolute returns above ``max_return`` exceed every price limit
    and are dropped as data errors. The date-by-symbol matrix stays distributed by symbol; only arrays with one
    row per trading day are collected to the driver.
    """
    returns = compute_daily_returns(bars).filter(f"abs(day_return) <= {max_return}")
    histories = returns.groupBy("symbol").agg(
        F.expr("collect_list(struct(unix_date(time) AS day, day_return)) AS points"),
        F.expr("avg(day_return) AS mean"),
    )
    centred = checkpointed(
        histories.selectExpr(
            "symbol",
            "transform(points, p -> struct(p.day AS day, p.day_return - mean AS value)) AS series",
        )
    )
    day_sums = (
        centred.selectExpr("inline(series)")
        .groupBy("day")
        .sum("value")
        .toArrow()
        .sort_by("day")
    )
    days, sums = (column.to_numpy() for column in day_sums.columns)
    factor = (
        _compute_leading_vector(centred, days, basis_vectors) if len(days) else sums
    )
    if factor @ sums < 0:
        factor = -factor

    def project_onto_factor(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, matrix in _iter_dense_blocks(batches, days):
            day_counts = block["series"].value_lengths().cast(pa.int64())
            columns = [
                block["symbol"],
                day_counts,
                matrix @ factor,
                (matrix * matrix).sum(axis=1),
            ]
            yield pa.record_batch(columns, ["symbol", "days", "loading", "squares"])

    return centred.mapInArrow(
        project_onto_factor,
        "symbol string, days bigint, loading double, squares double",
    ).selectExpr(
        "symbol",
        "days",
        "loading",
        "IF(squares >= 1e-12, loading * loading / squares, NULL) AS explained",
    )


def _iter_dense_blocks(
    batches: Iterable[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _SYMBOLS_PER_BLOCK):
            block = batch.slice(start, _SYMBOLS_PER_BLOCK)
            yield block, np.nan_to_num(to_dense_matrix(block["series"], days))


def _compute_leading_vector(
    centred: DataFrame, days: np.ndarray, basis_vectors: int
) -> np.ndarray:
    """Find the leading singular vector by subspace iteration. Exact in one pass if ``len(days) <= basis_vectors``."""
    subspace = np.random.default_rng(0).standard_normal(
        (len(days), min(len(days), basis_vectors))
    )
    for _ in range(_MAX_ITERATIONS):
        basis = np.linalg.qr(subspace)[0]
        subspace = _multiply_gram_matrix(centred, days, basis)
        eigvals, eigvecs = np.linalg.eigh(basis.T @ subspace)
        leading_vector = basis @ eigvecs[:, -1]
        if (
            np.linalg.norm(subspace @ eigvecs[:, -1] - eigvals[-1] * leading_vector)
            <= _TOLERANCE * eigvals[-1]
        ):
            return leading_vector
    raise ArithmeticError(
        f"no dominant factor emerged in {_MAX_ITERATIONS} passes; raise basis_vectors"
    )


def _multiply_gram_matrix(
    centred: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply the day-by-day Gram matrix by ``basis``, summing the per-partition products element-wise."""

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = sum(
            (
                matrix.T @ (matrix @ basis)
                for _, matrix in _iter_dense_blocks(batches, days)
            ),
            np.zeros_like(basis),
        )
        yield pa.record_batch({"cell": np.arange(basis.size), "value": product.ravel()})

    cells = (
        centred.mapInArrow(multiply_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    return cells.toArrow().sort_by("cell").column(1).to_numpy().reshape(basis.shape)
