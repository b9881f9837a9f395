"""Size-bounded sampling of training data for classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.skew import salted_join
from tradeloom.sources.workspace import stored, stored_with_count

# Maximum fraction of the sample's byte limit that a single text may use.
_MAX_SHARE = 1 / 4


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of documents and bytes of text in a training sample."""

    documents: int
    text_bytes: int


def sample_training_data(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit, *extra_cols: str
) -> pa.Table:
    """Return a deterministic sample of full texts with their ``label`` and ``extra_cols``.

    ``labels`` has ``doc_id`` and ``label`` columns. The sample is roughly class-balanced where the
    data allows, so rare labels stay represented. Null ids, null labels and empty texts carry no
    training signal and are skipped. Rows are returned in shuffled order.
    """
    labelled = labels.select("doc_id", "label").dropna().distinct()
    labelled, total_rows = stored_with_count(labelled, F.count("*"))
    label_counts = stored(labelled.groupBy("label").agg(F.count("*").alias("peers")))
    with_counts = salted_join(labelled, label_counts, "label", "peers", total_rows)
    # A uniform value times the label count approximates the document's rank within its label.
    rank = (F.xxhash64("doc_id", "label") / 2.0**64 + 0.5) * F.col("peers")
    candidates = with_counts.select("doc_id", "label", rank.alias("rank"))
    # Pre-filter by rank, or every task would send its local top-k rows to the final top-k task.
    candidates = candidates.where(F.col("rank") < 2 * limit.documents + 100).orderBy(
        "rank", "doc_id"
    )

    text_bytes = F.octet_length("text")
    texts = docs.select("doc_id", "text", *extra_cols)
    sample = stored(
        texts.join(F.broadcast(candidates.limit(limit.documents)), "doc_id")
        .where(text_bytes.between(1, limit.text_bytes * _MAX_SHARE))
        .select("rank", "label", F.make_valid_utf8("text").alias("text"), *extra_cols)
        .distinct()
    )
    sizes = (
        sample.groupBy("rank")
        .agg(F.sum(text_bytes).alias("size"))
        .toArrow()
        .sort_by("rank")
    )
    cutoff_idx = np.searchsorted(
        np.cumsum(sizes["size"]), limit.text_bytes, side="right"
    )
    if cutoff_idx < len(sizes):
        sample = sample.where(F.col("rank") < sizes["rank"][cutoff_idx].as_py())
    table = sample.withColumn("shuffled", F.xxhash64("rank", "text")).toArrow()
    return table.sort_by("shuffled").select(["label", "text", *extra_cols])
