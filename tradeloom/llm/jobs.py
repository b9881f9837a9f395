"""Predefined corpus jobs with the signature ``job(spark, data_dir) -> DataFrame``.

``data_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``conversations``, each stored as
``<name>.parquet``. Each job applies one operator to a full table and returns a flat-schema report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.chat import format_conversations
from tradeloom.llm.decontamination import find_contamination
from tradeloom.llm.host_quality import evaluate_quality_by_host
from tradeloom.llm.languages import fit_language_model, identify_languages
from tradeloom.llm.licenses import scan_licenses
from tradeloom.llm.mixing import plan_mix
from tradeloom.llm.repeats import remove_duplicate_substrings
from tradeloom.llm.secret_scan import PATTERNS, find_secrets
from tradeloom.llm.simhash import find_near_duplicate_groups
from tradeloom.llm.toxicity import fit_on_labels, score_toxicity

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the third of documents held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every logged conversation that is not a prefix of a longer one."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List contaminated documents with each matching benchmark item and its offsets."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document by the license phrases (the base labels) and notices it contains."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.col("coverage")).alias("score"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 200-byte substrings and hash each document's remaining content."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and whether both it and its source pass the quality rules."""
    base_rules = F.array(F.lit("too_short"), F.lit("repeated_phrases"))
    return evaluate_quality_by_host(
        read_table(spark, data_dir, "documents"), host="source"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and offsets of each document's secrets without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    kinds = [pattern.kind for pattern in PATTERNS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sampled word count per document, with source weights cycling through 1, 2, 3."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training split's labels and score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return score_toxicity(docs, fit_on_labels(docs, labels.where(~held_out()))).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the training split and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, fit_language_model(docs.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )
