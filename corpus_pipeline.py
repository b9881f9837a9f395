"""Five-stage pipeline that builds a training mix from raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory.
Its output is materialized as Parquet and read back as the next stage's ``docs``, so losing an
executor only requires recomputing part of one stage. Columns outside the ``documents`` schema
pass through unchanged, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.llm.decontamination import drop_contaminated
from tradeloom.llm.jobs import SOURCE_WEIGHTS, held_out, read_table
from tradeloom.llm.languages import fit_language_model, filter_identified
from tradeloom.llm.mixing import apply_mix, plan_mix
from tradeloom.llm.secret_scan import redact_secrets
from tradeloom.llm.simhash import drop_near_duplicates
from tradeloom.sources.workspace import drop_working_table, stored


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or has no single identifiable language.

    The model is trained on the documents' own ``lang`` labels. Filtering uses only the text, so a
    null ``lang`` or id does not exclude a document, and duplicates are all kept or all dropped.
    """
    return filter_identified(docs, fit_language_model(docs.where(~held_out())))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows count as duplicates, as do all texts without words. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or near match of an item in the ``benchmark`` table.

    Null and empty texts are kept, and duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return redact_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, numbered in ``copy``, to match the source weights.

    Null is treated as a separate source, null text has zero words, and duplicate rows all count.
    """
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the materialized training mix.

    Each stage's output is dropped once the next is written, so at most two copies of the corpus
    exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = stored(stage(spark, docs, sf_dir))
        drop_working_table(previous_docs)
    return docs
