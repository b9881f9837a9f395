"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each word using the word itself, its stems and suffix, its neighbours, and its stems'
in-document frequency, which separates sustained abuse from benign words with similar spelling.
It is trained on annotated spans. When only document labels are available, token labels are first
inferred from the words that are significantly overrepresented in toxic documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.arrays import mix64
from tradeloom.llm.crf import SLOT_BITS, Crf, TaggedTokens, fit_crf
from tradeloom.llm.texts import (
    TokenizedTexts,
    get_chunk_slices,
    apply_text_udf,
    to_struct_array,
)
from tradeloom.llm.training import SampleLimit, sample_training_data

DEFAULT_SAMPLE_LIMIT = SampleLimit(documents=4000, text_bytes=6 << 20)

_STEM_LENGTHS = (4, 5, 6)
_SUFFIX_LENGTH = 4
# Stem frequencies are bucketed by powers of two, from about one word in 64 to one in 512.
_RARITY_BITS = (6, 10)
_BATCH_BYTES = 1 << 16
# Feature selection thresholds: minimum toxic-to-clean frequency ratio and false positive rate.
_MIN_RATIO = 20
_SIGNIFICANCE_LEVEL = 0.05
# Word probabilities below this are not accumulated, so they cannot inflate a long document's score.
_BACKGROUND = 0.1
_SPAN_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "probability": pa.float64()}
)
_PREDICTION_TYPE = pa.struct({"score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)})


def _get_stem_bounds(
    length: int | None, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    return starts, ends if length is None else np.minimum(starts + length, ends)


def _get_suffix_bounds(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    return np.maximum(ends - _SUFFIX_LENGTH, starts), ends


class _Tokens:
    """Token features for a chunk of texts. ``forms`` holds hashes of each word and its stems."""

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedTexts(pc.utf8_lower(texts))
        hashes = words.part_hashes(
            *(partial(_get_stem_bounds, n) for n in (None, *_STEM_LENGTHS)),
            _get_suffix_bounds,
        )
        self.forms, self.endings = hashes[:-1], hashes[-1]
        self.forms += np.arange(len(self.forms), dtype=np.uint64)[:, None]
        self.opens = words.opens_text()

    def _recurrences(self) -> Iterator[np.ndarray]:
        """Yield features combining each stem with its bucketed count and frequency in its text."""
        text_idx = self.words.text_numbers()
        text_lengths = np.diff(self.words.bounds)[text_idx]
        for stems in self.forms[1:]:
            group_ids, _ = pd.factorize(stems + text_idx.astype(np.uint64))
            counts = np.bincount(group_ids)[group_ids]
            rarity = np.frexp(text_lengths // counts)[1].clip(*_RARITY_BITS)
            yield stems + (np.minimum(counts, 2) << 4 | rarity).astype(np.uint64)

    def slots(self) -> np.ndarray:
        prev_word = np.roll(self.forms[0], 1) * ~self.opens
        next_word = np.roll(self.forms[0] * ~self.opens, -1)
        features = chain(
            self.forms, [self.endings, prev_word, next_word], self._recurrences()
        )
        hashes = (mix64(row + (template << 8)) for template, row in enumerate(features))
        return np.stack([(row >> (64 - SLOT_BITS)).astype(np.int32) for row in hashes])

    def tagged(self, tags: np.ndarray) -> TaggedTokens:
        return TaggedTokens(self.slots(), self.opens, tags)


def _compute_dedup_mask(texts: pa.Array) -> np.ndarray:
    """Return a mask that drops near-duplicates of earlier texts, using MinHash on word trigrams.

    Duplicates would make any rare word in a single toxic document appear significant.
    """
    signatures = np.full((4, len(texts)), np.iinfo(np.uint64).max)
    for chunk in get_chunk_slices(texts):
        words = TokenizedTexts(pc.utf8_lower(texts[chunk]))
        hashes = words.hashes()
        text_idx = chunk.start + words.text_numbers()
        in_same_text = text_idx[2:] == text_idx[:-2]
        trigrams = (mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:])[in_same_text]
        for seed, min_hashes in enumerate(signatures):
            np.minimum.at(
                min_hashes, text_idx[2:][in_same_text], mix64(trigrams + seed)
            )
    match_counts = sum(
        pd.Index(min_hashes).duplicated().astype(int) for min_hashes in signatures
    )
    return (match_counts < 2) | (signatures[0] == np.iinfo(np.uint64).max)


def _find_significant_features(
    toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of significant toxic features, given their document counts in each class."""
    if not (toxic_counts.any() and clean_counts.any()):
        return np.zeros(len(toxic_counts), bool)
    total = toxic_counts + clean_counts
    toxic_share = toxic_counts.sum() / total.sum()
    # Chernoff bound on the binomial tail, Bonferroni-corrected for all features at least as common.
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1) / (np.maximum(total, 1) * share))
        for count, share in (
            (toxic_counts, toxic_share),
            (clean_counts, 1 - toxic_share),
        )
    )
    num_tests = np.cumsum(np.bincount(total)[::-1])[::-1][total]
    meets_min_ratio = (
        toxic_counts * (1 - toxic_share) >= _MIN_RATIO * clean_counts * toxic_share
    )
    return meets_min_ratio & (
        log_likelihood_ratio > np.log(num_tests / _SIGNIFICANCE_LEVEL)
    )


def _select_toxic_features(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return the hashes of the word forms that predict the toxic label.

    Each form yields two features: it occurs in a text, or it occurs in several distinct words of
    that text. Toxic texts covered by a selected feature are removed after each round, so that
    rarer features can reach significance in the remainder.
    """
    occurrences = []
    for chunk in get_chunk_slices(texts, _BATCH_BYTES):
        tokens = _Tokens(texts[chunk])
        text_idx = (chunk.start + tokens.words.text_numbers()).astype(np.uint32)
        is_new_word = ~pd.Index(tokens.forms[0] + text_idx).duplicated()
        for forms in tokens.forms:
            text_forms = pd.DataFrame(
                {"text": text_idx[is_new_word], "form": forms[is_new_word]}
            )
            occurrences.append(
                text_forms.assign(again=text_forms.duplicated()).drop_duplicates()
            )
    occurrences = pd.concat(occurrences, ignore_index=True)
    text_idx, (form_ids, forms) = occurrences["text"].to_numpy(), pd.factorize(
        occurrences["form"]
    )
    feature_ids = 2 * form_ids + occurrences["again"].to_numpy()

    count_docs = partial(np.bincount, minlength=2 * len(forms))
    clean_counts = count_docs(feature_ids[~is_toxic[text_idx]])
    text_idx, feature_ids = (
        text_idx[is_toxic[text_idx]],
        feature_ids[is_toxic[text_idx]],
    )
    is_selected = np.zeros(len(forms), bool)
    while (
        is_significant := _find_significant_features(
            count_docs(feature_ids), clean_counts
        )
    ).any():
        is_selected |= is_significant.reshape(-1, 2).any(axis=1)
        is_uncovered = ~np.isin(text_idx, text_idx[is_significant[feature_ids]])
        text_idx = text_idx[is_uncovered]
        feature_ids = feature_ids[is_uncovered]
    return forms[is_selected].to_numpy()


def fit_on_labels(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = DEFAULT_SAMPLE_LIMIT
) -> Crf:
    """Fit a CRF on document-level ``labels`` (``doc_id``, ``toxic``), with 1 for toxic, else 0.

    Training uses a sample within ``limit``, class-balanced where possible. Null ids, labels and
    texts are skipped. Unless both classes are present, the model predicts nothing as toxic.
    """
    labelled = labels.select("doc_id", (F.col("toxic").cast("int") > 0).alias("label"))
    sample = sample_training_data(docs, labelled, limit)
    if not len(sample):
        return fit_crf([])
    sample = sample.filter(_compute_dedup_mask(sample["text"].combine_chunks()))
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy()
    toxic_forms = _select_toxic_features(texts, is_toxic)
    batches = []
    for chunk in get_chunk_slices(texts, _BATCH_BYTES):
        tokens = _Tokens(texts[chunk])
        in_toxic_text = is_toxic[chunk][tokens.words.text_numbers()]
        batches.append(
            tokens.tagged(
                np.isin(tokens.forms, toxic_forms).any(axis=0) & in_toxic_text
            )
        )
    return fit_crf(batches)


def fit_on_spans(docs: DataFrame, limit: SampleLimit = DEFAULT_SAMPLE_LIMIT) -> Crf:
    """Fit a CRF on annotated ``spans``, each with a ``start`` and ``end`` in code points.

    A word is toxic if it starts within a span. Documents with null ``spans`` are treated as
    unannotated and skipped. Sampling is the same as in ``fit_on_labels``.
    """
    labelled = docs.select("doc_id", (F.array_size("spans") > 0).alias("label"))
    sample = sample_training_data(docs, labelled, limit, "spans")
    texts = sample["text"].combine_chunks()
    batches = []
    for chunk in get_chunk_slices(texts, _BATCH_BYTES):
        tokens = _Tokens(texts[chunk])
        span_mask = np.zeros(len(tokens.words.chars), bool)
        text_masks = np.split(span_mask, tokens.words.text_starts)[1:]
        for text_mask, spans in zip(text_masks, sample["spans"][chunk].to_pylist()):
            for span in filter(None, spans or ()):
                text_mask[span["start"] : span["end"]] = True
        batches.append(tokens.tagged(span_mask[tokens.words.starts]))
    return fit_crf(batches)


def _predict_toxicity(model: Crf, texts: pa.Array) -> pa.Array:
    tokens = _Tokens(texts)
    words = tokens.words
    text_idx = tokens.words.text_numbers()
    probs = model.marginals(tokens.slots(), tokens.opens)

    max_prob = np.zeros(len(texts))
    clean_prob = np.ones(len(texts))
    np.maximum.at(max_prob, text_idx, probs)
    meets_threshold = probs >= _BACKGROUND
    np.multiply.at(clean_prob, text_idx[meets_threshold], 1 - probs[meets_threshold])

    toxic_idx = np.flatnonzero(probs > 0.5)
    run_starts = np.flatnonzero(
        (np.diff(toxic_idx, prepend=-2) > 1) | tokens.opens[toxic_idx]
    )
    first_word = toxic_idx[run_starts]
    last_word = np.maximum.reduceat(toxic_idx, run_starts)
    columns = [
        *words.offsets(first_word, last_word),
        np.maximum.reduceat(probs[toxic_idx], run_starts),
    ]
    spans = words.lists_by_text(text_idx[first_word], columns, _SPAN_TYPE)
    return to_struct_array(
        [np.maximum(max_prob, 1 - clean_prob), spans], _PREDICTION_TYPE
    )


def score_toxicity(docs: DataFrame, model: Crf) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and toxic ``spans``, based only on its full text.

    A span is a run of words with toxicity probability above 0.5, given by its ``start`` and
    exclusive ``end`` in code points and its highest ``probability``. The score is the noisy-OR of
    the word probabilities that reach the background threshold, and is never below the highest
    word probability.

    Every row is scored, including duplicates and rows with null ids. A text that is null or has no
    words scores 0. Empty input produces an empty result. No shuffle is required.
    """
    prediction = apply_text_udf(
        partial(_predict_toxicity, model), _PREDICTION_TYPE
    ).alias("verdict")
    return docs.select("doc_id", prediction).select("doc_id", "verdict.*")
