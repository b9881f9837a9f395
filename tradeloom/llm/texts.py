"""Utilities for processing text in size-bounded Arrow chunks, with vectorized tokenization."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tradeloom.llm.arrays import SubstringHashes, slice_by_cost

# Matches a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 1 << 19
# Per-row overhead, so that chunks of empty texts are also bounded.
_ROW_BYTES = 128
_WORD_HASH_BATCH_SIZE = 1 << 13


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return an (id, text hash) key that distinguishes documents even with null or reused ids."""
    # Match the nullability of a stored key, or Spark casts the join key and adds a shuffle.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct(F.col("doc_id").alias("doc_id"), text_hash.alias("text_hash"))


def get_chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of about ``chunk_bytes`` each, without splitting any text."""
    return slice_by_cost(pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to chunks of the ``text`` column, producing one value per row.

    Nulls are passed as empty strings, and invalid UTF-8 sequences as replacement characters.
    """

    @F.arrow_udf(from_arrow_type(return_type))
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [func(texts[chunk]) for chunk in get_chunk_slices(texts)]
        return pa.chunked_array(results, return_type).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not evaluate it again in a pushed-down filter.
    return apply_in_chunks.asNondeterministic()(F.make_valid_utf8(text_or_empty()))


def _compute_char_mask(predicate: Callable, chars: np.ndarray) -> np.ndarray:
    return predicate(np.arange(chars.max() + 1, dtype=np.uint32).view("U1"))[chars]


def is_letter(chars: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are Unicode letters."""
    return _compute_char_mask(np.strings.isalpha, chars)


def is_letter_or_digit(chars: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are Unicode letters or digits."""
    return _compute_char_mask(np.strings.isalnum, chars)


class TokenizedTexts:
    """A batch of texts split into words: maximal runs of code points matching ``is_word_char``.

    ``chars`` holds the concatenated texts, each surrounded by newlines. ``starts`` and ``ends`` are
    word offsets into ``chars``, and text ``n`` has words ``bounds[n]`` up to ``bounds[n + 1]``.
    """

    def __init__(self, texts: pa.Array, is_word_char: Callable = is_letter_or_digit):
        joined = "\n".join(["", *texts.to_pylist(), ""])
        self.chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self.text_starts = np.cumsum(np.append(1, pc.utf8_length(texts).to_numpy() + 1))
        self.inside = is_word_char(self.chars)
        word_boundaries = np.flatnonzero(self.inside[1:] != self.inside[:-1]) + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.part_hashes(lambda starts, ends: (starts, ends))[0]

    def part_hashes(self, *span_funcs: Callable) -> np.ndarray:
        """Return one row of hashes per function, each mapping word bounds to substring bounds."""
        hashes = np.empty((len(span_funcs), len(self)), np.uint64)
        # Hashing needs about 30 bytes per character, so batch it to limit memory on long texts.
        for batch_start in range(0, len(self), _WORD_HASH_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WORD_HASH_BATCH_SIZE)
            base_offset = self.starts[batch_start]
            starts, ends = (
                self.starts[batch] - base_offset,
                self.ends[batch] - base_offset,
            )
            hasher = SubstringHashes(self.chars[base_offset : base_offset + ends[-1]])
            hashes[:, batch] = [
                hasher.of(*span_func(starts, ends)) for span_func in span_funcs
            ]
        return hashes

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def opens_text(self) -> np.ndarray:
        """Return a mask marking the first word of each text."""
        return np.diff(self.text_numbers(), prepend=-1) > 0

    def offsets(
        self, first_word: np.ndarray, last_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of word spans, relative to their texts."""
        base_offset = self.text_starts[
            np.searchsorted(self.bounds, first_word, side="right") - 1
        ]
        return self.starts[first_word] - base_offset, self.ends[last_word] - base_offset

    def lists_by_text(
        self, text_idx: np.ndarray, columns: list, element_type: pa.StructType
    ) -> pa.Array:
        """Group the rows of ``columns`` into one list per text. ``text_idx`` must be ascending."""
        bounds = np.searchsorted(text_idx, np.arange(len(self.bounds))).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, to_struct_array(columns, element_type))


def to_struct_array(columns: list, struct_type: pa.StructType) -> pa.StructArray:
    """Combine array-like columns into a struct array of the given type."""
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, struct_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))
