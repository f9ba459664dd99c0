"""Helpers for collecting and comparing test results."""

import math

from pyspark.sql import DataFrame


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted with nulls first."""
    rows = zip(
        *(
            column.to_pylist()
            for column in df.selectExpr(*columns or "*").toArrow().columns
        )
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=1e-9, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that two non-empty lists contain the same rows in any order, comparing floats within ``tolerance``."""
    assert expected, "the input gives no rows to compare"
    assert len(actual) == len(expected)
    assert set(actual[0]) == set(expected[0])
    float_cols = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    exact_cols = sorted(set(actual[0]) - float_cols)

    def sort_key(row: dict) -> list[str]:
        return [repr(row[name]) for name in exact_cols] + [
            f"{row[name] or 0:.12g}{row[name] is None}" for name in float_cols
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"\n{actual_row}\n{expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
