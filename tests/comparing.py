"""Helpers for comparing DataFrames with expected rows, ignoring row order."""

import math
from datetime import UTC, datetime
from decimal import Decimal


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, with timestamps in UTC regardless of the local time zone."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [tuple(map(plain, row)) for row in zip(*columns)]


def assert_rows(df, expected):
    """Assert that a DataFrame has exactly the expected rows. Floats are compared with a tolerance."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted((tuple(map(plain, row)) for row in expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def plain(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return int(value) if isinstance(value, Decimal) and value == int(value) else value


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_equal(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12, abs_tol=1e-12) or repr(
            ours
        ) == repr(theirs)
    return ours == theirs and type(ours) is type(theirs)
