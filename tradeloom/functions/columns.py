"""Helpers for controlling where Spark evaluates expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, even if downstream filters reference them.

    Predicate pushdown through a plain projection duplicates the expression, which doubles the cost
    of parsing. Wrapping the columns in a single-row generator blocks that pushdown.
    """
    return df.select(
        "*", F.inline(F.array(F.struct(*columns.values()))).alias(*columns)
    )
