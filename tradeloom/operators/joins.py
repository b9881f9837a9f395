"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.sources.workspace import stored

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def broadcast_if_small(df: DataFrame, row_bytes: int | Column) -> DataFrame:
    """Hint a broadcast join if a stored DataFrame's total ``row_bytes`` fit the limit, else merge."""
    can_broadcast = (
        df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    ) <= BROADCAST_LIMIT_BYTES
    return df.hint("broadcast" if can_broadcast else "merge")


def null_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose keys occur in ``right_df``, treating nulls as equal."""
    right_keys = right_df.select(
        *[F.col(key).alias(f"_wanted_{key}") for key in join_keys]
    )
    join_conditions = [
        F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in join_keys
    ]
    return left_df.join(right_keys.distinct(), join_conditions, "left_semi")


def with_group_aggregates(
    df: DataFrame, group_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to a stored DataFrame's rows, avoiding a window's single task per group.

    The aggregates are stored before being joined back, so Spark broadcasts them if they are
    small. Otherwise it reshuffles both sides, the only case in which it can split a skewed key.
    """
    return df.join(stored(df.groupBy(*group_keys).agg(*aggregates)), list(group_keys))
