"""Technical indicators on adjusted closes. Windows count traded days and ignore gaps between them."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.analytics.returns import SYMBOL_WINDOW, with_adjusted_close
from barhouse.functions.numbers import finite_columns

# Indicator name -> (aggregate expression, window size in bars).
ROLLING_INDICATORS = {
    "ma_5": ("avg(adj_close)", 5),
    "ma_20": ("avg(adj_close)", 20),
    "ma_60": ("avg(adj_close)", 60),
    "std_20": ("stddev_samp(adj_close)", 20),
    "high_20": ("max(adj_close)", 20),
    "low_20": ("min(adj_close)", 20),
    "volume_ma_5": ("avg(volume)", 5),
}


def compute_rolling_indicators(bars: DataFrame) -> DataFrame:
    """Compute ``ROLLING_INDICATORS`` for every traded day. Each indicator is null until its window is full."""
    indicators = [
        f"""IF(row_number() OVER ({SYMBOL_WINDOW}) >= {window_size},
               {aggregate} OVER ({SYMBOL_WINDOW} ROWS {window_size - 1} PRECEDING), NULL) AS {name}"""
        for name, (aggregate, window_size) in ROLLING_INDICATORS.items()
    ]
    closes = with_adjusted_close(bars).withColumns(finite_columns("volume"))
    return closes.selectExpr("symbol", "time", "adj_close", *indicators)


def macd(bars: DataFrame) -> DataFrame:
    """Compute the 12- and 26-day EMAs, the MACD line, the 9-day signal line and the histogram.

    An EMA is recursive, so a window frame can't express it. Each symbol's history (at most one point per
    calendar day) is collected into an array instead, and the recurrence is vectorized across symbols.
    """
    points = F.expr("sort_array(collect_list(struct(time, adj_close))) AS points")
    histories = with_adjusted_close(bars).groupBy("symbol").agg(points)
    emas = histories.mapInArrow(
        _compute_macd_batches,
        "symbol string, time date, ema_12 double, ema_26 double, signal double",
    )
    return emas.selectExpr(
        "* EXCEPT (signal)",
        "ema_12 - ema_26 AS macd",
        "signal",
        "macd - signal AS histogram",
    )


def _compute_ema(values: np.ndarray, lengths: np.ndarray, span: int) -> np.ndarray:
    """Compute the exponential moving average of each series concatenated in ``values``."""
    offsets = np.cumsum(lengths) - lengths
    ema = values.copy()
    for step in range(1, lengths.max(initial=0)):
        indices = offsets[lengths > step] + step
        ema[indices] = ema[indices - 1] + 2 / (span + 1) * (
            values[indices] - ema[indices - 1]
        )
    return ema


def _compute_macd_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["points"].value_lengths().to_numpy()
        times, closes = batch["points"].flatten().flatten()
        fast_ema, slow_ema = (
            _compute_ema(closes.to_numpy(), lengths, span) for span in (12, 26)
        )
        yield pa.record_batch(
            {
                "symbol": batch["symbol"].take(
                    np.repeat(np.arange(len(batch)), lengths)
                ),
                "time": times,
                "ema_12": fast_ema,
                "ema_26": slow_ema,
                "signal": _compute_ema(fast_ema - slow_ema, lengths, 9),
            }
        )
