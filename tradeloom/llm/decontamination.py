"""Detect exact and approximate matches of benchmark items in a corpus.

The benchmark is indexed in bounded-size blocks, and each index is shipped to the executors, so the
search never shuffles the corpus. Item-sized windows are embedded and hashed as described in
``edit_distance``, and every hash collision is verified by the full item's exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.arrays import mix64, slice_by_cost, ragged_indices
from tradeloom.llm.edit_distance import closest_matches, walks_for_recall
from tradeloom.llm.texts import TokenizedTexts, document_key, apply_text_udf
from tradeloom.operators.joins import broadcast_if_small
from tradeloom.operators.ordering import with_running_sum
from tradeloom.sources.workspace import stored, stored_with_count

_MAX_WINDOW_SIZE = 64
_MAX_NGRAM_SIZE = 3
_SLOTS_PER_WORD = 8
_MAX_CELLS_PER_BATCH = 1 << 19


def _window_sizes(lengths: np.ndarray) -> np.ndarray:
    """Round lengths down to three significant bits so that similar-sized items share walks.

    Long items are first split into equal parts, with the edit budget divided evenly among them.
    """
    lengths = lengths // np.maximum(-(-lengths // _MAX_WINDOW_SIZE), 1)
    shift = np.maximum(np.frexp(lengths)[1] - 3, 0)
    return lengths >> shift << shift


def _hash_ngrams(word_hashes: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
    """Yield the hash slots of the n-grams starting at each word, for n = 1, 2, and so on."""
    ngram_hashes = np.zeros_like(word_hashes)
    for offset in range(_MAX_NGRAM_SIZE):
        ngram_hashes = mix64(ngram_hashes + np.roll(word_hashes, -offset))
        yield (ngram_hashes >> (64 - slot_bits)).view(np.int64)


def _padded_spans(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts[:, None] + np.arange((ends - starts).max())
    return word_hashes.take(positions, mode="clip") * (positions < ends[:, None])


class _HashTables:
    """Locality-sensitive hash (LSH) tables for items with the same window size.

    Items longer than one window are covered by several, with the last aligned to the item's end.
    If an item matches a passage within its edit budget, at least one of its windows is within
    ``edits`` edits of a window in that passage.
    """

    def __init__(
        self, index: _BenchmarkIndex, items: np.ndarray, size: int, recall: float
    ):
        lengths = index.lengths[items]
        self.edits = int((index.edits[items] // (lengths // size)).max())
        self.walks = walks_for_recall(size, self.edits, recall)
        row, window_idx = ragged_indices(-(-lengths // size))
        self.items = items[row]
        self.offsets = np.minimum(window_idx * size, lengths[row] - size)
        starts = index.firsts[self.items] + self.offsets
        keys = np.hstack(
            [self.walks.keys(index.words, batch) for batch in self._batches(starts)]
        )
        order = np.argsort(keys, axis=None)
        self.windows = (order % len(starts)).astype(np.int32)
        unique, offsets = np.unique(keys.ravel()[order], return_index=True)
        self.keys = pd.Index(unique)
        self.bounds = np.append(offsets, len(order)).astype(np.int32)

    def _batches(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        batch_size = _MAX_CELLS_PER_BATCH // self.walks.coins.size + 1
        return (starts[i : i + batch_size] for i in range(0, len(starts), batch_size))

    def possible_starts(self, unseen_masks: list[np.ndarray]) -> np.ndarray:
        """Return the start positions of windows that pass the n-gram count filter.

        ``unseen_masks`` flags the n-grams absent from these items, for n = 1, 2, and so on. Each
        edit introduces at most ``n`` unseen n-grams (Ukkonen, 1992), so a window over that budget
        cannot match. Most n-grams in a text are unseen even when all of its words are known.
        """
        is_candidate = np.ones(len(unseen_masks[0]), bool)
        for n, is_unseen in enumerate(unseen_masks[: self.walks.size], start=1):
            n_ngrams = self.walks.size - n + 1
            cum_unseen = np.cumsum(np.pad(is_unseen, (1, n_ngrams - 1)), dtype=np.int32)
            is_candidate &= (
                cum_unseen[n_ngrams:] - cum_unseen[:-n_ngrams] <= n * self.edits
            )
        return np.flatnonzero(is_candidate)

    def collisions(
        self, word_hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of hash collisions as stacked (window start, item, item offset) arrays."""
        for batch in self._batches(starts):
            slots = self.keys.get_indexer(self.walks.keys(word_hashes, batch).ravel())
            hits = np.flatnonzero(slots >= 0)
            bucket_starts = self.bounds[slots[hits]]
            counts = self.bounds[slots[hits] + 1] - bucket_starts
            for chunk in slice_by_cost(counts, _MAX_CELLS_PER_BATCH):
                hit, offset = ragged_indices(counts[chunk])
                start = batch[hits[chunk][hit] % len(batch)]
                pairs = (
                    start * len(self.items)
                    + self.windows[bucket_starts[chunk][hit] + offset]
                )
                start, window = np.divmod(np.unique(pairs), len(self.items))
                yield np.stack([start, self.items[window], self.offsets[window]])


class _BenchmarkIndex:
    """Index for matching one block of benchmark items against chunks of texts."""

    def __init__(self, items: pa.Table, max_edit_ratio: float, recall: float):
        words = TokenizedTexts(pc.utf8_lower(items["text"].combine_chunks()))
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words.hashes()
        self.firsts = words.bounds
        self.lengths = np.diff(words.bounds)
        self.edits = np.floor(self.lengths * max_edit_ratio + 1e-9).astype(int)
        sizes = _window_sizes(self.lengths)
        self.tables = [
            _HashTables(self, np.flatnonzero(sizes == size), size, recall)
            for size in np.unique(sizes[sizes > 0]).tolist()
        ]
        # One bit per window size in each slot, set if an item of that size has an n-gram there.
        self.slot_bits = (_SLOTS_PER_WORD * len(self.words) + 1).bit_length()
        self.known_runs = np.zeros(1 << self.slot_bits, np.uint32)
        size_by_word = np.repeat(sizes, self.lengths)
        for slots in _hash_ngrams(self.words, self.slot_bits):
            for bit, tables in enumerate(self.tables):
                self.known_runs[slots[size_by_word == tables.walks.size]] |= 1 << bit
        int_fields = dict.fromkeys(("edits", "start", "end"), pa.int64())
        self.match_type = pa.struct({"item_id": self.item_ids.type, **int_fields})

    def _candidates(self, words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
        """Return deduplicated candidates as stacked (text, item, start word) arrays.

        Each estimated start is rounded down by at most the item's edit budget.
        """
        bitmasks = [
            self.known_runs.take(slots)
            for slots in _hash_ngrams(hashes, self.slot_bits)
        ]
        text_by_word = words.text_numbers()
        candidates = [np.zeros((3, 0), int)]
        for bit, tables in enumerate(self.tables):
            starts = tables.possible_starts(
                [mask & (1 << bit) == 0 for mask in bitmasks]
            )
            for start, item, offset in tables.collisions(hashes, starts):
                item_start = start - offset
                item_start -= item_start % (self.edits[item] + 1)
                candidates.append(np.stack([text_by_word[start], item, item_start]))
        return pd.DataFrame(np.hstack(candidates).T).drop_duplicates().to_numpy().T

    def _verified(
        self, words: TokenizedTexts, hashes: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return verified matches as stacked (text, item, edits, first word, last word) arrays."""
        matches = [np.zeros((5, 0), int)]
        length_buckets = np.frexp(self.lengths[candidates[1]])[1]
        for bucket in np.unique(length_buckets):
            group = candidates[:, length_buckets == bucket]
            for batch in slice_by_cost(
                self.lengths[group[1]], _MAX_CELLS_PER_BATCH // 16
            ):
                text, item, start = group[:, batch]
                length = self.lengths[item]
                max_edits = self.edits[item]
                low = np.maximum(start - max_edits, words.bounds[text])
                high = np.minimum(
                    start + length + 2 * max_edits, words.bounds[text + 1]
                )
                patterns = _padded_spans(
                    self.words, self.firsts[item], self.firsts[item + 1]
                )
                edits, first, end = closest_matches(
                    patterns, length, _padded_spans(hashes, low, high)
                )
                match = text, item, edits, low + first, np.minimum(low + end, high) - 1
                matches.append(np.stack(match)[:, edits <= max_edits])
        return np.hstack(matches)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the closest match for every benchmark item found in each text."""
        words = TokenizedTexts(pc.utf8_lower(texts))
        hashes = words.hashes()
        matches = self._verified(words, hashes, self._candidates(words, hashes))
        ranked = pd.DataFrame(matches[:, np.lexsort(matches[::-1])].T)
        text, item, edits, first, last = ranked.drop_duplicates([0, 1]).to_numpy().T
        columns = [self.item_ids.take(item), edits, *words.offsets(first, last)]
        return words.lists_by_text(text, columns, self.match_type)


def _iter_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield deduplicated items in one or more blocks of ``block_bytes``, plus at most one item."""
    text = F.make_valid_utf8("text").alias("text")
    items = (
        benchmark.where(F.col("text").isNotNull()).select("item_id", text).distinct()
    )
    items = items.withColumns(
        {"table": F.lit(0), "hash": F.xxhash64("item_id", "text")}
    )
    blocks_df = with_running_sum(
        items, ["table"], ["hash"], "before", F.octet_length("text") + 1
    )
    blocks_df = blocks_df.withColumn("block", F.floor(F.col("before") / block_bytes))
    blocks_df, last_block = stored_with_count(blocks_df, F.max("block"))
    for block in range((last_block or 0) + 1):
        yield blocks_df.where(F.col("block") == block).select(
            "item_id", "text"
        ).toArrow()


def _matches(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float,
    recall: float,
    block_bytes: int,
) -> DataFrame:
    if not (0 <= max_edit_ratio <= 1 / 3 and 0 < recall < 1):
        raise ValueError("edit_share must be 0 to 1/3, and recall between 0 and 1")
    match_dfs = []
    for items in _iter_blocks(benchmark, block_bytes):
        index = _BenchmarkIndex(items, max_edit_ratio, recall)
        matches = apply_text_udf(index.search, pa.list_(index.match_type)).alias(
            "matches"
        )
        match_df = docs.select(document_key().alias("key"), matches)
        # Materialize each block's matches so that no query plan holds more than one index.
        match_dfs.append(stored(match_df.select("key", F.inline("matches"))))
    return reduce(DataFrame.union, match_dfs)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.15,
    recall: float = 0.99,
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Return one row per document and matching benchmark item (``item_id``, ``text``).

    Words are case-insensitive alphanumeric tokens. A document matches an item if it contains a
    span whose word-level edit distance (insertions, deletions and substitutions) is at most
    ``edit_share`` times the item's word count. The output has ``doc_id``, ``item_id``, the closest
    span's ``edits``, and its ``start`` and exclusive ``end`` in code points. Ties resolve to the
    first span.

    Exact copies are always found, and there are no false positives. Copies with the maximum number
    of randomly placed edits are found with a probability of roughly ``recall`` or higher. The
    corpus is scanned once per ``block_bytes`` of benchmark text.

    Texts that are null or have no words never match, on either side. Items are deduplicated, while
    duplicate documents each produce their own rows. Null ids are preserved. The result is empty if
    either input is empty.
    """
    matches = _matches(docs, benchmark, edit_share, recall, block_bytes)
    return matches.select("key.doc_id", "item_id", "edits", "start", "end")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.15,
    recall: float = 0.99,
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    matches = _matches(docs, benchmark, edit_share, recall, block_bytes)
    contaminated = broadcast_if_small(
        stored(matches.select("key").distinct()), row_bytes=48
    )
    keyed_df = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed_df.join(contaminated, "key", "left_anti").select("row.*")
