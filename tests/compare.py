"""Order-insensitive comparison of result rows."""

import math


def collect_rows(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order: doubles within ``tolerance`` (relative or absolute), the rest exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, wanted {expected_row}; {len(actual)} rows for {len(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row):
    return [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
