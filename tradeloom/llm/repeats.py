"""Exact substring deduplication using a distributed sparse suffix array.

A window is a substring of length ``min_bytes``. Its anchor is the position of its minimizer, the
seed (a shorter substring) with the smallest hash. Identical windows have the same seed at the same
offset, and adjacent windows usually share an anchor. It is therefore enough to sort the suffixes at
anchors whose seed occurs more than once, bucketed by seed. Each bucket is sorted forward and
backward from the anchors; two windows match if the common prefixes are long enough in both sorts.

Oversized buckets are salted into sub-buckets. One copy of each distinct window per sub-bucket is
carried over to another pass, which uses the whole window as the seed to break up the hot key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.llm.arrays import SubstringHashes, slice_by_cost, ragged_indices
from tradeloom.llm.skew import salted_join
from tradeloom.llm.suffix_sort import sort_suffixes
from tradeloom.llm.texts import get_chunk_slices, document_key, text_or_empty
from tradeloom.sources.workspace import stored, stored_with_count

# Split texts into overlapping chunks of this many windows to bound the number of anchors per row.
_WINDOWS_PER_CHUNK = 1 << 14
_HASH_BATCH_BYTES = 1 << 17
_SORT_BATCH_BYTES = 1 << 21
_CHUNK_KEYS = ["key", "offset"]


def _flatten_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their boundary offsets."""
    values = array.to_pylist()
    return np.frombuffer(b"".join(values), np.uint8), np.cumsum([0, *map(len, values)])


def _extend_schema(df: DataFrame, columns: list[str], extra_ddl: str) -> StructType:
    return StructType([*df.select(*columns).schema, *StructType.fromDDL(extra_ddl)])


def _split_into_chunks(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into ``(key, offset, bytes)`` chunks, with each window in exactly one chunk."""
    max_offset = F.length("bytes") - min_bytes
    offsets = F.explode(
        F.sequence(F.lit(0), max_offset, F.lit(_WINDOWS_PER_CHUNK))
    ).alias("offset")
    chunk = F.substring(
        "bytes", F.col("offset") + 1, _WINDOWS_PER_CHUNK + min_bytes - 1
    )
    return (
        texts.where(max_offset >= 0)
        .select("key", offsets, "bytes")
        .withColumn("bytes", chunk)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values


def _find_anchors(
    chunks: DataFrame, min_bytes: int, seed_bytes: int, hash_seed: int
) -> DataFrame:
    """Return one row per segment, a run of windows in a chunk that share an anchor.

    Each row has the chunk keys, the ``seed`` hash, the segment's ``start`` and ``length`` within
    the chunk, and ``lead``, the byte offset of the anchor within the segment.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in (
                batch[rows]
                for rows in get_chunk_slices(batch["bytes"], _HASH_BATCH_BYTES)
            ):
                chunk_idx, seed, *positions = _compute_segments(
                    sub_batch["bytes"], min_bytes, seed_bytes, hash_seed
                )
                columns = [
                    *sub_batch.select(_CHUNK_KEYS).take(chunk_idx),
                    seed,
                    *np.array(positions, np.int32),
                ]
                yield pa.record_batch(columns, schema.names)

    schema = _extend_schema(
        chunks, _CHUNK_KEYS, "seed bigint, start int, length int, lead int"
    )
    return chunks.mapInArrow(process_batches, schema)


def _compute_segments(
    chunks: pa.Array, min_bytes: int, seed_bytes: int, hash_seed: int
) -> tuple[np.ndarray, ...]:
    data, bounds = _flatten_binary_array(chunks)
    seed_count = len(data) - seed_bytes + 1
    seed_hashes = SubstringHashes(data, hash_seed).of(
        slice(seed_count), slice(seed_bytes, None)
    )
    # Pack the position into the low bits so ties resolve to the leftmost seed.
    packed_keys = seed_hashes << 32 | np.arange(seed_count, dtype=np.uint64)
    anchors = _sliding_minimum(packed_keys, min_bytes - seed_bytes + 1).astype(
        np.uint32
    )

    stops = bounds[1:] - min_bytes + 1
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    splits = np.unique(np.concatenate([anchor_changes, bounds[:-1], stops]))
    chunk_idx = np.searchsorted(bounds, splits[:-1], side="right") - 1
    valid = splits[:-1] < stops[chunk_idx]
    chunk_idx = chunk_idx[valid]
    start = splits[:-1][valid]
    num_windows = np.diff(splits)[valid]
    anchor = anchors[start]
    seed = seed_hashes[anchor].view(np.int64)
    return (
        chunk_idx,
        seed,
        start - bounds[chunk_idx],
        num_windows + min_bytes - 1,
        anchor - start,
    )


def _bucket_candidate_segments(
    chunks: DataFrame, anchors: DataFrame, bucket_size: int
) -> DataFrame:
    """Return segments with a duplicate seed and their bytes, partitioned and sorted by bucket."""
    anchors, num_anchors = stored_with_count(anchors, F.count("*"))
    duplicate_seeds = stored(anchors.groupBy("seed").count().where("count > 1"))
    num_salts = F.ceil(F.col("count") / bucket_size)
    bucket = F.col("seed").bitwiseXOR(
        F.pmod(F.xxhash64(*_CHUNK_KEYS, "start"), num_salts)
    )
    segment = F.struct(
        bucket.alias("bucket"),
        (num_salts > 1).alias("split"),
        "start",
        "length",
        "lead",
    )
    candidates = salted_join(
        anchors, duplicate_seeds, "seed", "count", num_anchors
    ).groupBy(*_CHUNK_KEYS)
    candidates = stored(candidates.agg(F.collect_set(segment).alias("segments")))
    # Deduplicate chunks, flagging those that came from duplicate rows.
    unique_chunks = chunks.groupBy(*_CHUNK_KEYS).agg(
        F.first("bytes").alias("bytes"), (F.count("*") > 1).alias("repeated")
    )
    return (
        unique_chunks.join(candidates, _CHUNK_KEYS)
        .select(*unique_chunks.columns, F.inline("segments"))
        .withColumn("bytes", F.substring("bytes", F.col("start") + 1, "length"))
        .withColumn("offset", F.col("offset") + F.col("start"))
        .drop("start", "length")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )


def _rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``bucket`` so that no bucket spans multiple batches."""
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        bucket_starts = np.unique(batch["bucket"], return_index=True)[1]
        for bucket_slice in slice_by_cost(np.diff(bucket_starts), batch_size):
            yield batch[
                bucket_starts[bucket_slice.start] : bucket_starts[bucket_slice.stop]
            ]
        buffered = [batch[bucket_starts[-1] :]]
    yield from buffered


def _compare_windows(
    segments: pa.Array, left_lens: np.ndarray, bucket_sizes: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``[segment, window]`` masks of duplicates and first occurrences within each bucket."""
    data, bounds = _flatten_binary_array(segments)
    anchors = bounds[:-1] + left_lens
    right_lens = np.diff(bounds) - left_lens
    forward_sort = sort_suffixes(data, anchors, right_lens, bucket_sizes)
    backward_sort = sort_suffixes(
        data[::-1], len(data) - anchors, left_lens, bucket_sizes
    )

    def group_by_prefix(order: np.ndarray, lcp: np.ndarray, length: int) -> np.ndarray:
        group_ids = np.empty_like(order)
        group_ids[order] = np.cumsum(lcp < length)
        return group_ids

    is_duplicate, is_first = np.zeros((2, len(left_lens), left_lens.max() + 1), bool)
    for left in range(left_lens.max() + 1):
        right = min_bytes - left
        eligible = np.flatnonzero((left_lens >= left) & (right_lens >= right))
        keys = group_by_prefix(*forward_sort, right) << 32 | group_by_prefix(
            *backward_sort, left
        )
        window_keys = pd.Index(keys[eligible])
        is_duplicate[eligible, left_lens[eligible] - left] = window_keys.duplicated(
            keep=False
        )
        is_first[eligible, left_lens[eligible] - left] = ~window_keys.duplicated()
    return is_duplicate, is_first


def _runs(
    flags: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start byte and exclusive end byte of each run of flagged windows."""
    row, edge = np.nonzero(np.diff(flags, axis=1, prepend=False, append=False))
    return row[::2], edge[::2], edge[1::2] + min_bytes - 1


def _find_repeats_in_buckets(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return duplicate spans (``offset`` to ``stop``) and next-pass chunks (non-null ``bytes``)."""

    def build_spans(
        batch: pa.RecordBatch, row, start, stop, data: list | None = None
    ) -> pa.RecordBatch:
        bounds = (batch["offset"].to_numpy()[row] + np.stack([start, stop])).astype(
            np.int32
        )
        data = pa.array(data or [None] * len(row), batch["bytes"].type)
        return pa.record_batch([batch["key"].take(row), *bounds, data], schema.names)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches, _SORT_BATCH_BYTES // min_bytes + 1):
            bucket, _ = ragged_indices(
                np.unique(batch["bucket"], return_counts=True)[1]
            )
            dedup_keys = (
                bucket << 32 | batch["bytes"].dictionary_encode().indices.to_numpy()
            )
            _, unique_rows, inverse, counts = np.unique(
                dedup_keys, return_index=True, return_inverse=True, return_counts=True
            )
            is_duplicate, is_first = _compare_windows(
                batch["bytes"].take(unique_rows),
                batch["lead"].to_numpy()[unique_rows].astype(int),
                np.bincount(bucket[unique_rows]),
                min_bytes,
            )
            # Identical segments are sorted only once, so flag all their windows as duplicates.
            lengths = pc.binary_length(batch["bytes"]).to_numpy()
            in_bounds = np.arange(is_duplicate.shape[1]) <= lengths[:, None] - min_bytes
            has_copy = (counts[inverse] > 1) | np.asarray(batch["repeated"])
            yield build_spans(
                batch,
                *_runs(
                    is_duplicate[inverse] | in_bounds & has_copy[:, None], min_bytes
                ),
            )

            is_split = np.asarray(batch["split"])[unique_rows]
            row, start, stop = _runs(is_first & is_split[:, None], min_bytes)
            carryover = batch["bytes"].take(unique_rows[row]).to_pylist()
            data = [
                segment[low:high] for segment, low, high in zip(carryover, start, stop)
            ]
            yield build_spans(batch, unique_rows[row], start, stop, data)

    schema = _extend_schema(segments, ["key"], "offset int, stop int, bytes binary")
    return segments.mapInArrow(process_batches, schema)


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals into a sorted ``spans`` array per ``key``."""
    window_spec = Window.partitionBy("key").orderBy("offset", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(
        F.col("offset") > F.coalesce(prev_max_stop, F.lit(-1)), F.col("offset")
    )
    return (
        spans.withColumn("opens", new_span_start)
        .withColumn("start", F.max("opens").over(window_spec))
        .groupBy("key", "start")
        .agg(F.max("stop").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` with the given sorted byte spans removed."""

    def slice_bytes(start: Column, end: Column) -> Column:
        return F.substring(data, start + 1, end - start).cast("string")

    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    # String casts and concatenation preserve the raw bytes, even if they are not valid UTF-8.
    return F.array_join(F.zip_with(starts, ends, slice_bytes), "").cast("binary")


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, bucket_size: int = 1024
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including the first and any that
    overlap, both within and across documents. Matches never span document boundaries. The result is
    exact, and each task sorts at most roughly ``bucket_size`` suffixes against each other.

    Returns each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` (``start`` and exclusive
    ``end``, in bytes) and ``kept`` bytes. ``kept`` is binary because a span may split a character.

    Null texts are treated as empty. Duplicate rows match each other and are all returned. Null and
    non-unique IDs are supported. Empty input produces empty output.
    """
    if min_bytes < 1 or bucket_size < 4:
        raise ValueError("min_bytes must be at least 1, and bucket_size at least 4")
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )
    chunks = _split_into_chunks(texts, min_bytes)
    seed_bytes = -(-min_bytes // 4)
    span_dfs, pending = [], True
    while pending:
        anchors = _find_anchors(chunks, min_bytes, seed_bytes, hash_seed=len(span_dfs))
        segments = _bucket_candidate_segments(chunks, anchors, bucket_size)
        result, pending = stored_with_count(
            _find_repeats_in_buckets(segments, min_bytes), F.count("bytes")
        )
        span_dfs.append(result.where("bytes IS NULL").drop("bytes"))
        chunks = result.where("bytes IS NOT NULL").drop("stop")
        seed_bytes = min_bytes

    spans = F.coalesce("spans", F.array())
    return texts.join(_merged(reduce(DataFrame.union, span_dfs)), "key", "left").select(
        "key.doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(F.col("bytes"), spans).alias("kept"),
    )
