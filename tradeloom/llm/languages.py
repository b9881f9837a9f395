"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a logistic classifier over character n-grams. The
codewords are well separated, so decoding tolerates a few bit errors. Decoding is loss-weighted
(Escalera et al., 2010): each bit is weighted by its training accuracy for the language.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.texts import (
    TokenizedTexts,
    get_chunk_slices,
    is_letter,
    apply_text_udf,
    to_struct_array,
)
from tradeloom.llm.training import SampleLimit, sample_training_data

UNDETERMINED = "und"

_SLOT_BITS = 17
_SPACE = np.uint32(ord(" "))
_CHARACTERS_AT_ONCE = 1 << 20
# Up to this many languages, use an exhaustive code with one bit per binary split of the languages.
_MAX_EXHAUSTIVE_LANGUAGES = 5
_EPOCHS = 4
_MIN_UPDATES = 2000
_LEARNING_RATE = 2.0
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "ambiguous": pa.bool_(),
        "rejected": pa.bool_(),
    }
)


class _NgramMatrix(NamedTuple):
    """Sparse COO matrix of texts by hashed n-grams, sorted by text, with L2-normalized rows."""

    text: np.ndarray
    slot: np.ndarray
    value: np.ndarray


def _count_ngrams(words: TokenizedTexts, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams ending in one batch of characters, grouped by packed (text, slot) key."""
    end = min(start + _CHARACTERS_AT_ONCE, len(words.chars))
    context = slice(max(start - 2, 0), end)
    chars = np.append(
        _SPACE, np.where(words.inside[context], words.chars[context], _SPACE)
    )
    chars = chars[start - 2 - end :]
    # Collapse consecutive spaces, keeping only the one directly after a word.
    positions = np.flatnonzero(
        words.inside[start:end] | words.inside[start - 1 : end - 1]
    )
    first, middle, last = (chars[offset:].take(positions) for offset in range(3))
    # Stop n-grams at the start of their word, which also keeps them out of the previous text.
    first[middle == _SPACE] = _SPACE

    row_keys = np.arange(len(words.text_starts) - 1, dtype=np.uint32) << _SLOT_BITS
    key_prefixes = np.repeat(
        row_keys, np.diff(words.text_starts.clip(start, end))
    ).take(positions)
    keys, ngram_hash = [], np.uint32(0)
    for char in (last, middle, first):
        ngram_hash = (ngram_hash ^ char) * np.uint32(0x9E3779B1)
        keys.append(key_prefixes | ngram_hash >> (32 - _SLOT_BITS))
    return np.unique(np.concatenate(keys), return_counts=True)


def _merge_counts(
    *counted: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*counted))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, counts)


def _build_ngram_matrix(texts: pa.Array) -> _NgramMatrix:
    """Build features for a chunk of texts from character 1- to 3-grams of space-padded words.

    Text is lowercased, and non-letter characters are treated as spaces.
    """
    words = TokenizedTexts(pc.utf8_lower(texts), is_letter)
    starts = range(1, len(words.chars), _CHARACTERS_AT_ONCE)
    keys, counts = reduce(
        _merge_counts, (_count_ngrams(words, start) for start in starts)
    )
    text = (keys >> _SLOT_BITS).astype(int)
    slot = (keys % (1 << _SLOT_BITS)).astype(int)
    return _NgramMatrix(text, slot, np.sqrt(counts / np.bincount(text, counts)[text]))


def build_codewords(n_classes: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per language and no constant columns."""
    if n_classes <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(n_classes - 1, 0))
        return (splits >> np.arange(n_classes)[:, None] & 1) * 2.0 - 1
    signs = np.tile(
        np.arange(n_classes) % 2 * 2.0 - 1, (math.ceil(10 * math.log2(n_classes)), 1)
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(signs, axis=1).T for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_classes, 1)].max(),
    )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Classifier with ``code`` and ``reliability`` per (language, bit) and per-bit ``weights``."""

    languages: list[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted logistic loss of its codeword."""
        loss = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.code == sign)).T
            for sign in (1, -1)
        )
        likelihood = np.exp(loss.min(axis=1, keepdims=True, initial=np.inf) - loss)
        return likelihood / likelihood.sum(axis=1, keepdims=True)

    def judge(self, texts: pa.Array, min_gap: float) -> pa.Array:
        """Return language predictions for one chunk of texts."""
        text, slot, value = _build_ngram_matrix(texts)
        margins = [
            np.bincount(text, coef.take(slot) * value, len(texts))
            for coef in self.weights
        ]
        probs = self.decode(np.reshape(margins, (len(self.weights), len(texts))).T)
        has_letters = np.bincount(text, minlength=len(texts)) > 0
        # Prepend two zero columns for UNDETERMINED, chosen when no language scores above zero.
        probs = np.pad(probs * has_letters[:, None], ((0, 0), (2, 0)))
        labels = pa.array([UNDETERMINED] * 2 + self.languages).take(
            probs.argmax(axis=1)
        )
        second, best = np.sort(probs, axis=1)[:, -2:].T
        ambiguous = (second > 0) & (best - second < min_gap)
        return to_struct_array(
            [labels, best, ambiguous, ambiguous | ~has_letters], _PREDICTION_TYPE
        )


def _build_examples(
    texts: pa.Array, labels: list[str]
) -> list[tuple[str, np.ndarray, np.ndarray]]:
    examples = []
    for chunk in get_chunk_slices(texts):
        ngrams = _build_ngram_matrix(texts[chunk])
        text_indices, starts = np.unique(ngrams.text, return_index=True)
        slots = np.split(ngrams.slot.astype(np.int32), starts[1:])
        values = np.split(ngrams.value.astype(np.float32), starts[1:])
        examples += zip((labels[chunk.start + i] for i in text_indices), slots, values)
    return examples


def fit_language_model(
    docs: DataFrame,
    limit: SampleLimit = SampleLimit(documents=4000, text_bytes=8 << 20),
) -> LanguageModel:
    """Train on ``text`` and ``lang`` using a language-balanced sample capped by ``limit``.

    Rows with a null id, a null ``lang`` or no letters are skipped. If no rows remain, the model
    has no languages.
    """
    sample = sample_training_data(
        docs, docs.select("doc_id", F.col("lang").alias("label")), limit
    )
    examples = _build_examples(
        sample["text"].combine_chunks(), sample["label"].to_pylist()
    )
    languages = sorted({label for label, _, _ in examples})
    code = build_codewords(len(languages))
    label_to_idx = {language: i for i, language in enumerate(languages)}

    weights = np.zeros((1 << _SLOT_BITS, code.shape[1]), np.float32)
    n_updates = max(_EPOCHS * len(examples), _MIN_UPDATES) if examples else 0
    for update in range(n_updates):
        label, slots, values = examples[update % len(examples)]
        errors = (code[label_to_idx[label]] - np.tanh(values @ weights[slots] / 2)) / 2
        step = _LEARNING_RATE * (1 - update / n_updates) * errors
        weights[slots] += np.outer(values, step.astype(np.float32))

    correct = np.ones_like(code)
    total = np.full((len(languages), 1), 2)
    for label, slots, values in examples:
        correct[label_to_idx[label]] += (
            code[label_to_idx[label]] * (values @ weights[slots]) > 0
        )
        total[label_to_idx[label]] += 1
    accuracy = correct / total
    reliability = accuracy * code.shape[1] / accuracy.sum(axis=1, keepdims=True)
    return LanguageModel(languages, code, reliability, np.ascontiguousarray(weights.T))


def _prediction_column(model: LanguageModel, min_gap: float) -> Column:
    return apply_text_udf(lambda texts: model.judge(texts, min_gap), _PREDICTION_TYPE)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_gap: float = 0.1
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``ambiguous`` and ``rejected`` for each row.

    ``score`` is the probability of the nearest codeword, computed over the full text. A prediction
    is ambiguous if the top two probabilities differ by less than ``min_gap``; ties are broken by
    language name. Texts that are null or have no letters get ``und`` with score 0 and are rejected,
    as are ambiguous ones. A model with no languages predicts ``und`` for every text and rejects
    only those with no letters.

    Each input row produces one output row, including duplicates and rows with null ids. Empty
    input gives empty output. No shuffle is required.
    """
    return docs.select(
        "doc_id", _prediction_column(model, min_gap).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_gap: float = 0.1
) -> DataFrame:
    """Drop the rows rejected by ``identify_languages`` and return the rest unchanged."""
    return docs.where(~_prediction_column(model, min_gap)["rejected"])
