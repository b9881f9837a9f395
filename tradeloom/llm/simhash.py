"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Manku et al., 2007).

Fingerprints within Hamming distance ``d`` differ in at most ``d`` blocks. Joining on every
combination of all but ``d`` blocks therefore finds every near-duplicate pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.arrays import slice_by_cost, ragged_indices
from tradeloom.llm.skew import salted_join
from tradeloom.llm.texts import document_key, apply_text_udf
from tradeloom.operators.graphs import connected_components
from tradeloom.operators.joins import broadcast_if_small
from tradeloom.sources.workspace import stored, stored_with_count

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 1 << 15
_COMPARISON_BATCH_SIZE = 1 << 20
# Shuffling one extra fingerprint row costs about as much as this many comparisons.
_COMPARISONS_PER_ROW = 200


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(42))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "big", signed=True
    )


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of ``text``: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_chunk(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in encoded], pa.int64()
        )

    return apply_text_udf(fingerprint_chunk, pa.int64())


def build_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks so that any two fingerprints within ``max_distance`` match under some mask.

    More blocks mean more masks, but also longer join keys with fewer random collisions. The block
    count minimizes the estimated cost for ``num_fingerprints`` and does not affect the matches.
    """

    def estimate_cost(block_count: int) -> float:
        expected_collisions = num_fingerprints / 2 ** (
            _FINGERPRINT_BITS * (1 - max_distance / block_count)
        )
        return math.comb(block_count, max_distance) * (
            _COMPARISONS_PER_ROW + expected_collisions
        )

    num_blocks = min(range(max_distance + 2, _FINGERPRINT_BITS + 1), key=estimate_cost)
    blocks = [
        (1 << _FINGERPRINT_BITS * (n + 1) // num_blocks)
        - (1 << _FINGERPRINT_BITS * n // num_blocks)
        for n in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, num_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_candidate_tiles(
    fingerprints: DataFrame, masks: list[int], cell_size: int
) -> DataFrame:
    """Build tiles (bounded ``left`` and ``right`` arrays) covering all pairs that share a bucket.

    Oversized buckets are hash-partitioned into cells, and each pair of cells forms one tile.
    Fingerprints are distinct, so exact duplicates never skew a bucket, and near-duplicates can
    only grow it to the extent that they differ in the unmasked bits.
    """
    bucket_keys = ["mask", "blocks"]
    keyed = fingerprints.select("node", F.explode(F.lit(np.array(masks))).alias("mask"))
    keyed = keyed.withColumn("blocks", F.col("node").bitwiseAND(F.col("mask")))
    cell_counts = keyed.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / cell_size).alias("cells")
    )
    oversized_buckets = broadcast_if_small(
        stored(cell_counts.where("cells > 1")), row_bytes=32
    )

    cell = F.pmod(F.xxhash64("node"), "cells").alias("cell")
    cells = stored(
        keyed.join(oversized_buckets, bucket_keys, "left")
        .groupBy(*bucket_keys, cell)
        .agg(F.collect_list("node").alias("nodes"), F.first("cells").alias("cells"))
        .where("size(nodes) > 1 OR cells > 1")
        .fillna({"cell": 0, "cells": 1})
    )
    left = cells.selectExpr(
        *bucket_keys,
        "cell AS low",
        "explode(sequence(cell, cells - 1)) AS high",
        "nodes AS left",
    )
    right = cells.selectExpr(
        *bucket_keys,
        "explode(sequence(0, cell)) AS low",
        "cell AS high",
        "nodes AS right",
    )
    return left.join(right.hint("merge"), [*bucket_keys, "low", "high"]).select(
        "left", "right"
    )


def _build_spanning_forest(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Reduce an edge list to at most one edge per node, preserving its connected components."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (is_unmerged := parent[edges[0]] != parent[edges[1]]).any():
        edges = parent[edges[:, is_unmerged]]
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    is_child = parent != np.arange(len(nodes))
    return [nodes[parent[is_child]], nodes[is_child]]


def _find_verified_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Check Hamming distances within each tile and emit spanning forests of the matching pairs."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left_sizes, right_sizes = (
                side.value_lengths().to_numpy().astype(int) for side in batch
            )
            for chunk in slice_by_cost(
                left_sizes * right_sizes, _COMPARISON_BATCH_SIZE
            ):
                left, right = (side[chunk].flatten().to_numpy() for side in batch)
                tile_idx, _ = ragged_indices(left_sizes[chunk])
                left_idx, right_offsets = ragged_indices(right_sizes[chunk][tile_idx])
                right_starts = np.cumsum(right_sizes[chunk]) - right_sizes[chunk]
                left = left[left_idx]
                right = right[right_starts[tile_idx][left_idx] + right_offsets]
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                yield pa.record_batch(
                    _build_spanning_forest(left[is_match], right[is_match]),
                    ["left", "right"],
                )

    return tiles.mapInArrow(verify_candidates, "left bigint, right bigint")


class _DuplicateGroups(NamedTuple):
    """Materialized per-row fingerprints, distinct fingerprints and components, plus a row count."""

    prints: DataFrame
    members: DataFrame
    components: DataFrame
    total: int


def _build_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_size: int
) -> _DuplicateGroups:
    if shingle_words < 1 or not 0 <= max_distance <= _FINGERPRINT_BITS - 2:
        raise ValueError(
            f"shingles need a word, and max_distance must be 0 to {_FINGERPRINT_BITS - 2}"
        )
    fingerprints = docs.select(
        document_key().alias("key"), fingerprint(shingle_words).alias("node")
    )
    fingerprints, total_rows = stored_with_count(fingerprints, F.count("*"))
    nulls_last_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    nodes = fingerprints.groupBy("node").agg(
        F.min(nulls_last_key).alias("eldest"), F.count("*").alias("rows")
    )
    nodes, num_nodes = stored_with_count(nodes, F.count("*"))

    tiles = _build_candidate_tiles(
        nodes, build_block_masks(num_nodes, max_distance), cell_size
    )
    components = connected_components(nodes, _find_verified_edges(tiles, max_distance))
    members = stored(components.join(nodes, "node"))
    aggregates = F.min("eldest")["key"].alias("first"), F.count("*").alias("nodes")
    return _DuplicateGroups(
        fingerprints,
        members,
        stored(members.groupBy("component").agg(*aggregates)),
        total_rows,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Fingerprints are deduplicated before the search,
    and no task compares much more than two cells of ``cell_size`` fingerprints at once.

    Null and empty texts have fingerprint 0 and are matched like any other text. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the group is null. Empty input produces
    an empty result.
    """
    fingerprints, members, components, total_rows = _build_duplicate_groups(
        docs, shingle_words, max_distance, cell_size
    )
    node_components = salted_join(members, components, "component", "nodes", total_rows)
    node_components = stored(
        node_components.selectExpr("node", "rows", "first.doc_id AS component_id")
    )
    return salted_join(
        fingerprints, node_components, "node", "rows", total_rows
    ).selectExpr("key.doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_size: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Rows are returned unchanged. Ties between rows with the same id and text are broken arbitrarily.
    """
    groups = _build_duplicate_groups(docs, shingle_words, max_distance, cell_size)
    canonical_keys = groups.components.selectExpr("first AS key")
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )
