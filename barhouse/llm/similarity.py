"""Size, overlap and prefix bounds implied by a Jaccard similarity threshold, in exact integer arithmetic."""

from fractions import Fraction
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Count = TypeVar("Count", np.ndarray, Column)


def _floor_divide(values: Count, divisor: int) -> Count:
    return (
        F.call_function("div", values, F.lit(divisor))
        if isinstance(values, Column)
        else values // divisor
    )


class JaccardThreshold:
    """A minimum Jaccard similarity, accurate to three decimals. Methods accept 64-bit NumPy arrays or Spark columns."""

    def __init__(self, threshold: float):
        if not 0.001 <= threshold <= 1:
            raise ValueError("the similarity threshold must lie between 0.001 and 1")
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(1000).as_integer_ratio()
        )
        # Matching sets are only guaranteed to share a pair of tokens adjacent in both if the threshold exceeds 0.5.
        self.shares_pairs = 2 * self._part > self._whole

    def smallest_partner(self, size: Count) -> Count:
        """Return the minimum size of a matching set, which is also the minimum overlap with any match."""
        return _floor_divide(size * self._part + self._whole - 1, self._whole)

    def largest_partner(self, size: Count, missing_tokens: Count) -> Count:
        """Return the maximum size of a matching set that lacks ``missing_tokens`` of this set's tokens."""
        return (
            _floor_divide(
                (size - missing_tokens) * (self._part + self._whole), self._part
            )
            - size
        )

    def largest_partner_by_pairs(self, size: Count, missing_pairs: Count) -> Count:
        """Return the maximum size of a match lacking ``missing_pairs`` adjacent token pairs. See ``shares_pairs``."""
        numerator = size * (2 * self._whole - self._part) - missing_pairs * (
            self._part + self._whole
        )
        return _floor_divide(numerator, 2 * self._part - self._whole)

    def overlap(self, size: Count, other_size: Count) -> Count:
        """Return the minimum number of tokens that two sets of these sizes must share to match."""
        divisor = self._part + self._whole
        return _floor_divide((size + other_size) * self._part + divisor - 1, divisor)

    def prefix(self, size: Count, n_shared: Count | int = 1) -> Count:
        """Return the prefix length guaranteed to contain the first ``n_shared`` tokens shared with any matching set."""
        return size - self.smallest_partner(size) + n_shared
