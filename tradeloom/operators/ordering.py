"""Skew-resistant ranking and window operators that never send a whole group to one task.

A standard window puts all rows of a key in one task, which stalls when a single topic partition,
trade or feed dominates the table. These operators range-partition rows by key and sort order into
evenly sized partitions (slices). Windows run within each partition, and per-partition aggregates
propagate values across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tradeloom.sources.workspace import materialize, stored_with_count

# `monotonically_increasing_id` stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33
# Gaps are first detected within blocks of 2 ** 12 consecutive numbers.
_BLOCK_BITS = 12
_SAMPLES_PER_PARTITION = 20
_PARTITION_HELPER_COLUMNS = ("_group", "_slice", "_place")


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, along with any per-key ``aggregates``.

    Partial aggregation reduces hot keys in each task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    max_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    grouped = df.groupBy(*keys).agg(max_row, *aggregates)
    return grouped.select(*keys, "_winner.*", *grouped.columns[len(keys) + 1 :])


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a hot key stays small.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= n)


def row_index_in_partition() -> Column:
    """Return a row's zero-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], slices: int | None = None
) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID ``_slice`` and row index ``_place``.

    Range bounds come from a sample, so the result is checkpointed to keep them fixed.
    """
    partitioned = (
        df.repartitionByRange(slices, *order_by)
        if slices
        else df.repartitionByRange(*order_by)
    )
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": row_index_in_partition(),
    }
    return materialize(
        partitioned.sortWithinPartitions(*order_by).withColumns(position_cols)
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    start: int = 1,
    slices: int | None = None,
) -> DataFrame:
    """Sort globally and add consecutive row numbers. The result preserves the sort order.

    ``slices`` sets the number of partitions, which Spark otherwise chooses from the data size.
    """
    partitioned = _range_partition(df, order_by, slices)
    row_number = _partition_start_offset(partitioned, start) + F.col("_place")
    return partitioned.withColumn(name, row_number).drop(*_PARTITION_HELPER_COLUMNS)


def _partition_start_offset(partitioned: DataFrame, start: int) -> Column:
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    return F.from_json(F.lit(str(list(offsets))), "array<bigint>")[F.col("_slice")]


def _assign_range_partition(
    df: DataFrame, key: Column, bounds: Column, num_bounds: int
) -> DataFrame:
    """Add ``_slice``, the number of descending ``bounds`` above the key, using binary search."""
    df = df.withColumns({"_key": key, "_slice": F.lit(0)})
    for bit in reversed(range(num_bounds.bit_length())):
        candidate = F.col("_slice") + (1 << bit)
        is_below_bound = F.get(bounds, candidate - 1) > F.col("_key")
        df = df.withColumn(
            "_slice", F.when(is_below_bound, candidate).otherwise(F.col("_slice"))
        )
    return df


def with_row_number_desc(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Sort by ``key`` descending and add row numbers starting at 1.

    An alternative to ``with_row_number`` for rows that are expensive to process. ``key`` must be a
    unique struct of strings, numbers or booleans.

    The input is stored unsorted. Partition bounds are sampled once and embedded in the plan, so no
    sorted copy is needed and non-key columns are read and shuffled only once.
    """
    table, row_count = stored_with_count(df, F.count("*"))
    sample_size = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SAMPLES_PER_PARTITION
    )
    keys = table.select(key.alias("key"))
    sample = keys.sample(sample_size / max(row_count, sample_size), seed=0).orderBy(
        F.desc("key")
    )
    json_keys = [
        text for (text,) in sample.select(F.to_json("key")).take(2 * sample_size)
    ]
    json_keys = json_keys[_SAMPLES_PER_PARTITION::_SAMPLES_PER_PARTITION]
    bounds = F.from_json(
        F.lit(f"[{','.join(json_keys)}]"), ArrayType(keys.schema["key"].dataType)
    )

    assigned = _assign_range_partition(table, key, bounds, len(json_keys))
    local_rank = F.row_number().over(
        Window.partitionBy("_slice").orderBy(F.desc("_key"))
    )
    # `repartitionByRange` would scan all columns again to sample its own bounds.
    partitioned = assigned.repartitionById(len(json_keys) + 1, "_slice")
    return partitioned.withColumn(
        name, _partition_start_offset(assigned, 0) + local_rank
    ).drop("_key", "_slice")


def _range_partition_by_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Structs compare null fields as equal, so rows with a null key form a group like any other.
    return _range_partition(df, [*keys, *order_by]).withColumn(
        "_group", F.struct(*keys)
    )


class _RunningAggregate(NamedTuple):
    """An aggregate function, a combiner for its partial results, and the scan direction."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[str, str], Column]
    direction: Callable[[str], Column]


_MAX_PRECEDING = _RunningAggregate(F.max, F.greatest, F.asc)
_MIN_FOLLOWING = _RunningAggregate(F.min, F.least, F.desc)
_SUM_PRECEDING = _RunningAggregate(
    F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right), F.asc
)


def _scan(
    partitioned: DataFrame, name: str, value: Column, agg: _RunningAggregate
) -> DataFrame:
    """Add a running aggregate of ``value`` within each group, excluding the current row."""

    def exclusive_scan(
        column: Column | str, partition_by: list[str], order_by: str
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(agg.direction(order_by))
        return agg.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    partition_keys = ["_group", "_slice"]
    prefix_aggregates = (
        partitioned.groupBy(*partition_keys)
        .agg(agg.aggregate(value).alias("_summary"))
        .select(
            *partition_keys,
            exclusive_scan("_summary", ["_group"], "_slice").alias("_carried"),
        )
        .where(F.col("_carried").isNotNull())
    )
    return (
        partitioned.withColumn(name, exclusive_scan(value, partition_keys, "_place"))
        .join(prefix_aggregates, partition_keys, "left")
        .withColumn(name, agg.combine(name, "_carried"))
        .drop("_carried")
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    value: Column,
) -> DataFrame:
    """Add column ``name`` with the maximum ``value`` over the key's preceding rows."""
    return _scan(
        _range_partition_by_keys(df, keys, order_by), name, value, _MAX_PRECEDING
    ).drop(*_PARTITION_HELPER_COLUMNS)


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    value: Column,
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over the key's preceding rows, or 0 if none."""
    return _scan(
        _range_partition_by_keys(df, keys, order_by), name, value, _SUM_PRECEDING
    ).drop(*_PARTITION_HELPER_COLUMNS)


def _with_nearest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    value: Column,
    agg: _RunningAggregate,
) -> DataFrame:
    indexed_value = F.when(
        value.isNotNull(), F.struct("_slice", "_place", value.alias("value"))
    )
    scanned = _scan(
        _range_partition_by_keys(df, keys, order_by), name, indexed_value, agg
    )
    return scanned.withColumn(name, F.col(name)["value"]).drop(
        *_PARTITION_HELPER_COLUMNS
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    value: Column,
) -> DataFrame:
    """Add column ``name`` with the key's previous non-null ``value`` (``lag`` ignoring nulls)."""
    return _with_nearest(df, keys, order_by, name, value, _MAX_PRECEDING)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    value: Column,
) -> DataFrame:
    """Add column ``name`` with the key's next non-null ``value`` (``lead`` ignoring nulls).

    Applied to a union of two datasets, this acts as an as-of join without generating row pairs.
    """
    return _with_nearest(df, keys, order_by, name, value, _MIN_FOLLOWING)


def find_missing_ranges(
    df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    expected_from: int | None = None,
) -> DataFrame:
    """Find each key's maximal ranges of missing integers below its highest ``sequence_col`` value.

    The sequence starts at ``expected_from``, which defaults to the key's minimum. The result
    contains the keys, ``gap_start``, ``gap_end`` (both inclusive) and ``missing_count``.
    """

    def make_gap(previous: Column, current: Column) -> Column:
        return F.struct(
            (previous + 1).alias("gap_start"), (current - 1).alias("gap_end")
        )

    def is_gap(candidate: Column) -> Column:
        return candidate["gap_start"] <= candidate["gap_end"]

    if expected_from is not None:
        df = df.where(F.col(sequence_col) >= expected_from)
    present = F.col("present")
    successors = F.slice(present, 2, F.size(present))
    inner_gaps = F.filter(
        F.transform(successors, lambda x, i: make_gap(present[i], x)), is_gap
    )
    blocks = (
        df.groupBy(*keys, F.shiftright(sequence_col, _BLOCK_BITS))
        .agg(F.sort_array(F.collect_set(sequence_col)).alias("present"))
        .select(
            *keys,
            F.array_min(present).alias("least"),
            F.array_max(present).alias("greatest"),
            inner_gaps.alias("inner_gaps"),
        )
    )
    with_lag = with_previous(blocks, keys, ["least"], "before", F.col("greatest"))
    previous_max = F.col("before")
    if expected_from is not None:
        previous_max = F.coalesce(previous_max, F.lit(expected_from - 1))
    gaps = F.concat(
        F.filter(F.array(make_gap(previous_max, F.col("least"))), is_gap), "inner_gaps"
    )
    return with_lag.select(*keys, F.inline(gaps)).withColumn(
        "missing_count", F.col("gap_end") - F.col("gap_start") + 1
    )
