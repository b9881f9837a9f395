"""Helpers for locating sample data and comparing DataFrames with expected rows."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql.types import StructType


def sample_folder(name):
    """Return the path to a sample dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


class Approx:
    """An expected number that compares equal within a floating-point tolerance."""

    def __init__(self, value, rel=1e-9):
        self.value, self.rel = float(value), rel

    def __eq__(self, other):
        if other is None:
            return False
        return math.isclose(self.value, other, rel_tol=self.rel, abs_tol=1e-11)

    def __repr__(self):
        return f"about {self.value}"


def collect_rows(df):
    """Collect rows as tuples, with timestamps in UTC regardless of the session time zone."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def _normalize_row(row):
    return tuple(
        "NaN" if isinstance(cell, float) and math.isnan(cell) else cell for cell in row
    )


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual, expected = list(map(_normalize_row, collect_rows(df))), list(
        map(_normalize_row, expected)
    )
    approx_indices = {
        i
        for row in expected
        for i, value in enumerate(row)
        if isinstance(value, Approx)
    }

    def get_exact_key(row):
        return tuple(value for i, value in enumerate(row) if i not in approx_indices)

    actual_counts = Counter(map(get_exact_key, actual))
    expected_counts = Counter(map(get_exact_key, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows, such as {unexpected[:3]}\n"
            f"{len(missing)} missing rows, such as {missing[:3]}"
        )
    actual_by_key = {get_exact_key(row): row for row in actual}
    for row in expected if approx_indices else ():
        assert row == actual_by_key[get_exact_key(row)], (
            row,
            actual_by_key[get_exact_key(row)],
        )


def assert_schema(df, schema):
    """Assert that the DataFrame's column names, types and order match the DDL schema."""
    actual = df.schema.simpleString()
    expected = StructType.fromDDL(schema).simpleString()
    assert actual == expected, f"{actual} is not {expected}"
