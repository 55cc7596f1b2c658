"""Helpers for comparing results, ignoring row order and floating-point error."""

from collections.abc import Iterable
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | Iterable[tuple]


def collect_sorted_rows(result: Rows) -> list[tuple]:
    """Return rows as tuples with UTC timestamps, sorted by their non-float values."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in result
    ]
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, abs=1e-6) if isinstance(value, float) else value
                for value in expected_row
            )
    assert len(actual) == len(expected)
