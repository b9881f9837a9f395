"""Parallel computation of the exact flush boundaries a sequential per-partition buffer would give.

Where a flush ends depends on where it starts, so the boundaries form a chain through all records.
Each block of records computes the flush end for every possible start, and from that the chain's
exit point for every possible entry point. Following those few links gives each block's actual entry
point, from which the block then traverses its own segment of the chain.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.times import MICROS_PER_SECOND, floor_div
from tradeloom.operators.graphs import aggregate_subtrees
from tradeloom.operators.ordering import with_row_number
from tradeloom.sources.topics import FlushPolicy
from tradeloom.sources.workspace import materialize, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Triggers that close a flush. If several fire at once, the first one listed is reported.
FLUSH_TRIGGERS = ("count", "bytes", "time", "drained")
_FLUSHES_PER_BLOCK = 16


def _find_threshold_indices(
    values: np.ndarray, thresholds: np.ndarray, lookahead: int
) -> np.ndarray:
    """For each index, find the next to reach its threshold, searching at least ``lookahead`` ahead."""
    range_maxima = [np.append(values, np.iinfo(values.dtype).max)]
    for level in range(min(lookahead, len(values)).bit_length() - 1):
        shifted = range_maxima[-1].take(
            np.arange(len(values) + 1) + (1 << level), mode="clip"
        )
        range_maxima.append(np.maximum(range_maxima[-1], shifted))
    indices = np.arange(len(values)) + 1
    for level, range_max in reversed(list(enumerate(range_maxima))):
        indices += (range_max[indices] < thresholds) * (1 << level)
    return indices


def _compute_flush_ends(
    records: pd.DataFrame, max_records: int, max_bytes: int, max_micros: int
) -> np.ndarray:
    """Compute, per trigger and record, the exclusive end index of a flush starting at that record."""
    partition_ids, sizes, timestamps = (
        records[name].to_numpy() for name in ("partition_id", "bytes", "micros")
    )
    cumulative_bytes = np.cumsum(sizes)
    byte_ends = (
        np.searchsorted(cumulative_bytes, cumulative_bytes - sizes + max_bytes) + 1
    )
    partition_ends = np.searchsorted(partition_ids, partition_ids, side="right")
    time_ends = _find_threshold_indices(
        timestamps, timestamps + max_micros, max_records
    )
    # Only a record in the same partition can fire the time trigger.
    time_ends += time_ends >= partition_ends
    return np.stack(
        [np.arange(len(records)) + max_records, byte_ends, time_ends, partition_ends]
    )


def assign_flushes(records: DataFrame, policy: FlushPolicy) -> DataFrame:
    """Assign a ``flush`` and its ``closed_by`` trigger to each of one topic's deduplicated records.

    Each partition's records are buffered in offset order. A flush is closed by ``count`` or
    ``bytes`` after the record that reaches the limit, and by ``time`` before the first record whose
    ``create_time`` is at least ``policy.max_seconds`` after that of the flush's first record. Any
    remaining records are flushed as ``drained``. A flush is identified by its first offset. The
    result has only those two columns, ``record_bytes``, ``partition_id`` and ``record_offset``.
    """
    max_records = policy.max_records
    max_bytes = policy.max_bytes
    max_micros = int(policy.max_seconds * MICROS_PER_SECOND)
    block_size = _FLUSHES_PER_BLOCK * max_records

    def compute_candidate_flushes(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("place")
        block_start = key[0] * block_size
        ends = _compute_flush_ends(pdf, max_records, max_bytes, max_micros)[
            :, :block_size
        ]
        exits = ends.min(axis=0)
        while (in_block := exits < len(exits)).any():
            exits[in_block] = exits[exits[in_block]]
        block_rows = pdf[["place", "record_offset"]][:block_size]
        return block_rows.assign(
            end=block_start + ends.min(axis=0),
            cause=ends.argmin(axis=0),
            exit=block_start + exits,
        )

    def select_flush_starts(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("place")
        flush_lengths = (pdf["end"] - pdf["place"]).tolist()
        starts = []
        index = min(np.flatnonzero(pdf["entered"].notna()), default=len(pdf))
        while index < len(pdf):
            starts.append(index)
            index += flush_lengths[index]
        return pdf.iloc[starts].drop(columns="entered")

    position_key = ["partition_id", "record_offset"]
    measures = {
        "bytes": F.zeroifnull(F.length("record_value")).cast("long"),
        "micros": F.zeroifnull(F.unix_micros("create_time")),
    }
    projected = materialize(
        records.withColumns(measures).select(*position_key, *measures)
    )
    indexed = with_row_number(projected, position_key, "place", start=0)

    # A flush can extend up to max_records into the next block, so those records go to both blocks.
    block_id = floor_div(F.col("place"), block_size)
    is_entry_candidate = F.col("place") % block_size < max_records
    block_ids = F.sequence(
        F.when(is_entry_candidate, F.greatest(block_id - 1, F.lit(0))).otherwise(
            block_id
        ),
        block_id,
    )
    schema = "place bigint, record_offset bigint, end bigint, cause int, exit bigint"
    overlapping_blocks = indexed.withColumn("block", F.explode(block_ids))
    candidates = stored(
        overlapping_blocks.groupBy("block").applyInPandas(
            compute_candidate_flushes, schema
        )
    )

    links = candidates.where(is_entry_candidate).selectExpr(
        "place AS node", "exit AS parent"
    )
    start_node = links.where("node = 0").selectExpr("node", "1L AS entered")
    entry_points = aggregate_subtrees(
        links, start_node, [], ["entered"]
    ).withColumnRenamed("node", "place")
    flushes = (
        candidates.join(entry_points, "place", "left")
        .groupBy(block_id)
        .applyInPandas(select_flush_starts, schema)
    )
    assignments = flushes.select(
        F.explode(F.sequence("place", F.col("end") - 1)).alias("place"),
        F.col("record_offset").alias("flush"),
        F.lit(list(FLUSH_TRIGGERS))[F.col("cause")].alias("closed_by"),
    )
    record_sizes = indexed.withColumnRenamed("bytes", "record_bytes")
    return record_sizes.join(assignments, "place").select(
        *position_key, "record_bytes", "flush", "closed_by"
    )
