"""Unsupervised anomaly scoring for reports.

An element's feature (the ``trait`` column) encodes its attributes, children and value pattern. The
model stores each feature's excess surprisal: ``-ln P(trait | path)`` minus the entropy of the path.
A rare feature therefore scores high on a near-constant path, and zero on a path that always varies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.text import null_if_empty
from tradeloom.functions.xml_trees import ELEMENTS
from tradeloom.operators.joins import broadcast_if_small, with_group_aggregates
from tradeloom.operators.ordering import with_row_number
from tradeloom.operators.reports import reports
from tradeloom.sources.workspace import materialize
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary

FEATURE_KEYS = ["node_path", "trait"]

# Excess surprisal up to this many nats (a factor of about 20) is treated as normal variation.
BASELINE_SURPRISAL = 3.0
# Surprisal assigned to features that are missing from the model.
UNSEEN_SURPRISAL = 20.0
_MAX_DISPLAY_CHARS = 32


def _truncate_with_hash(text: Column) -> Column:
    """Truncate long text, appending a hash of the full value to keep different values distinct."""
    truncated = F.concat_ws(
        "...", F.left(text, F.lit(_MAX_DISPLAY_CHARS)), F.hex(F.xxhash64(text))
    )
    return F.when(F.length(text) <= _MAX_DISPLAY_CHARS, text).otherwise(truncated)


def _get_value_pattern(text: Column) -> Column:
    """Return a number's sign and magnitude, digit-free text itself, or else the text's pattern."""
    number = text.try_cast("double")
    magnitude = F.concat_ws(
        "e",
        F.signum(number).cast("int"),
        F.floor(F.log10(F.abs(number))).try_cast("int"),
    )
    pattern = F.regexp_replace(text, r"[A-Za-z0-9]+", "x")
    return (
        F.when(text.rlike(r"\A-?\d+(\.\d+)?\z"), F.concat(F.lit("about "), magnitude))
        .when(text.rlike(r"\d"), F.concat(F.lit("like "), _truncate_with_hash(pattern)))
        .otherwise(_truncate_with_hash(text))
    )


def extract_report_features(
    raw_df: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Extract the feature (``trait``) of each distinct element in each report."""
    text = F.col("node_value")
    value_pattern = F.when(text != "", _get_value_pattern(text)).when(
        ~F.col("members").contains("/"), "(empty)"
    )
    feature = F.concat_ws(" ", null_if_empty(F.col("members")), value_pattern)
    return (
        reports(raw_df, [], vocabulary, elements=ELEMENTS)
        .select("row_id", F.inline("elements"))
        .select("row_id", "node_path", feature.alias("trait"))
    )


def fit_surprisals(features: DataFrame) -> DataFrame:
    """Fit the model by computing each feature's excess ``surprisal`` in nats."""
    counts = materialize(
        features.groupBy(*FEATURE_KEYS).agg(F.count("*").alias("seen"))
    )
    count = F.col("seen")
    # The path's total cancels out between -ln(count / total) and the entropy.
    expected_log_count = (F.sum(count * F.ln(count)) / F.sum(count)).alias("typical")
    surprisal = (F.col("typical") - F.ln(count)).alias("surprisal")
    return with_group_aggregates(counts, ["node_path"], expected_log_count).select(
        *FEATURE_KEYS, "seen", surprisal
    )


def rank_reports(
    features: DataFrame, model: DataFrame, all_seen: bool = False
) -> DataFrame:
    """Rank reports by descending ``unusualness``, with each one's most anomalous path and feature.

    Features are deduplicated per report, so a long schedule is not anomalous for its length alone.
    Set ``all_seen`` if the model was fitted on these same features, to join only the rare ones.
    """
    surprisal = F.col("surprisal")
    if all_seen:
        # Unmatched features are known to be normal here, and are dropped before any shuffle.
        rare_features = model.where(surprisal > BASELINE_SURPRISAL)
        rare_features = rare_features.select(
            F.xxhash64(*FEATURE_KEYS).alias("trait_hash"), "surprisal"
        )
        join_condition = F.xxhash64(*FEATURE_KEYS) == F.col("trait_hash")
        scored = features.join(
            broadcast_if_small(rare_features, row_bytes=32), join_condition, "left"
        )
    else:
        scored = features.join(model, FEATURE_KEYS, "left").fillna(
            UNSEEN_SURPRISAL, ["surprisal"]
        )
    anomaly = F.when(surprisal > BASELINE_SURPRISAL, F.struct(surprisal, *FEATURE_KEYS))
    report_scores = (
        scored.select("row_id", anomaly.alias("finding"))
        .distinct()
        .groupBy("row_id")
        .agg(
            F.bround(F.zeroifnull(F.sum("finding.surprisal")), 6).alias("unusualness"),
            F.count("finding").alias("odd_traits"),
            F.max("finding").alias("oddest"),
        )
    )
    ranked = with_row_number(
        materialize(report_scores), [F.desc("unusualness"), "row_id"], "place"
    )
    top_anomaly_columns = [
        F.col("oddest")[name].alias(f"oddest_{name}") for name in FEATURE_KEYS
    ]
    return ranked.select(
        "row_id", "place", "unusualness", "odd_traits", *top_anomaly_columns
    )
