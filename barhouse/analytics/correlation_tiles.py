"""Executor-side computations on a single tile, a bounded submatrix of a sector's correlation matrix."""

from collections import defaultdict

import numpy as np
import pyarrow as pa

# Below this ratio of centred to raw sum of squares, the one-pass formula suffers catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def to_dense_matrix(series: pa.Array, days: np.ndarray | None = None) -> np.ndarray:
    """Convert lists of ``(day, value)`` to a matrix with one column per day and NaN for missing values."""
    flat_days, flat_values = (field.to_numpy() for field in series.flatten().flatten())
    days = np.unique(flat_days) if days is None else days
    matrix = np.full((len(series), len(days)), np.nan)
    matrix[
        np.repeat(np.arange(len(series)), series.value_lengths()),
        np.searchsorted(days, flat_days),
    ] = flat_values
    return matrix


def _pearson(
    x: np.ndarray, y: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping day counts and correlations (NaN if undefined) between rows of ``x`` and rows of ``y``."""
    has_x = (~np.isnan(x)).astype(float)
    has_y = (~np.isnan(y)).astype(float)
    with np.errstate(all="ignore"):
        a, b = (
            np.nan_to_num(matrix - np.nanmedian(matrix, axis=1, keepdims=True))
            for matrix in (x, y)
        )
        days = has_x @ has_y.T
        sum_a = a @ has_y.T
        sum_b = has_x @ b.T
        ss_a, ss_b = (a * a) @ has_y.T, has_x @ (b * b).T
        centred_ss_a = ss_a - sum_a**2 / days
        centred_ss_b = ss_b - sum_b**2 / days
        correlation = (a @ b.T - sum_a * sum_b / days) / np.sqrt(
            centred_ss_a * centred_ss_b
        )
        is_unstable = (centred_ss_a <= _CANCELLATION_THRESHOLD * ss_a) | (
            centred_ss_b <= _CANCELLATION_THRESHOLD * ss_b
        )
        for i, j in np.argwhere(is_unstable & (days >= min_days)):
            pair = np.array([x[i], y[j]])[:, has_x[i] * has_y[j] > 0]
            correlation[i, j] = (
                np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
            )
    return days, np.where(days >= min_days, correlation, np.nan)


def _correlate_tile(tile: pa.Table, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Return symmetric day-count and correlation matrices over the tile's rows, filled for left-right pairs."""
    series = to_dense_matrix(tile["series"].combine_chunks())
    left, right = (np.flatnonzero(tile[side]) for side in ("is_left", "is_right"))
    days = np.zeros((len(tile), len(tile)), np.int64)
    correlation = np.full((len(tile), len(tile)), np.nan)
    for matrix, block in zip(
        (days, correlation), _pearson(series[left], series[right], min_days)
    ):
        matrix[np.ix_(left, right)] = block
        matrix[np.ix_(right, left)] = block.T
    np.fill_diagonal(correlation, np.nan)
    return days, correlation


def find_top_peers(tile: pa.Table, min_days: int, top_n: int) -> pa.Table:
    """Find each symbol's ``top_n`` peers in the tile by correlation rounded to six decimals, breaking ties by symbol."""
    tile = tile.sort_by("symbol")
    days, correlation = _correlate_tile(tile, min_days)
    score = correlation.round(6)
    top_indices = np.argsort(-score, axis=1, kind="stable")[:, :top_n]
    rows, ranks = np.nonzero(~np.isnan(np.take_along_axis(score, top_indices, axis=1)))
    pairs = rows, top_indices[rows, ranks]
    return pa.table(
        {
            "symbol": tile["symbol"].take(pairs[0]),
            "peer": tile["symbol"].take(pairs[1]),
            "days": days[pairs],
            "correlation": correlation[pairs],
            "score": score[pairs],
        }
    )


def summarize_links(tile: pa.Table, min_days: int, threshold: float) -> pa.Table:
    """Return one row per linked symbol with its links and the smallest symbol in its component within the tile.

    To avoid double counting, a pair that also shares an ``earlier`` sector is counted there instead. If either
    symbol has no sector list, the peer is emitted in ``named_links`` for deduplication downstream.
    """
    tile = tile.sort_by("symbol")
    adjacency = _correlate_tile(tile, min_days)[1] >= threshold

    roots = np.arange(len(tile))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]

    rows_by_earlier_sector = defaultdict(list)
    for row, sectors in enumerate(tile["earlier"].to_pylist()):
        for sector in sectors or ():
            rows_by_earlier_sector[sector].append(row)
    missing_sector_list = tile["earlier"].is_null().to_numpy()
    named_mask = adjacency & (missing_sector_list | missing_sector_list[:, None])
    count_mask = adjacency & ~named_mask
    for rows in rows_by_earlier_sector.values():
        count_mask[np.ix_(rows, rows)] = False

    symbols = tile["symbol"].combine_chunks()
    named_links = pa.ListArray.from_arrays(
        np.r_[0, named_mask.sum(axis=1).cumsum()], symbols.take(named_mask.nonzero()[1])
    )
    summary = {
        "symbol": symbols,
        "root": symbols.take(roots),
        "links": count_mask.sum(axis=1),
        "named_links": named_links,
    }
    return pa.table(summary).filter(adjacency.any(axis=1))
