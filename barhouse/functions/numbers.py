"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barhouse.functions.text import quoted

# Number formats used by vendors. Spark's cast alone would also accept 1.5d, 0x1p3 and padded strings.
_NUMBER_PATTERN = (
    r"(?i)^[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|inf|infinity)\z"
)
_NAN_PATTERN = r"(?i)^[+-]?nan\z"
_PLAIN_DECIMAL_PATTERN = r"^[0-9.]*+\z"


def all_plain_decimals(array_column: str) -> Column:
    """Check whether a string array contains only digits and dots, in which case a cast accepts only valid decimals."""
    return F.expr(
        f"concat_ws('', {array_column}) RLIKE {quoted(_PLAIN_DECIMAL_PATTERN)}"
    )


def parse_number(text: str, is_plain: str = "false") -> Column:
    """Parse a signed decimal, ``inf``, ``infinity`` or ``nan`` as a double. Any other input yields null.

    Regex validation is much slower than the cast, so it is skipped where ``is_plain`` is true. Pass the result of
    ``all_plain_decimals`` over this field and its sibling fields.
    """
    return F.expr(
        f"""CASE WHEN IF({is_plain}, {text} <> '', {text} RLIKE {quoted(_NUMBER_PATTERN)}) THEN try_cast({text} AS DOUBLE)
                 WHEN {text} RLIKE {quoted(_NAN_PATTERN)} THEN double('nan') END"""
    )


def finite_sql(column: str) -> str:
    """Return ``finite`` as a SQL fragment for use in larger expressions."""
    return f"IF(abs({column}) < double('inf'), {column}, NULL)"


def finite(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(finite_sql(column))


def finite_columns(*columns: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that applies ``finite`` to each column."""
    return {column: finite(column) for column in columns}
