"""Profile the structure of XML documents of any vocabulary: nodes, paths and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.times import week_start
from tradeloom.functions.xml_readers import Reader, read_xml
from tradeloom.functions.xml_trees import (
    ELEMENT_PATHS,
    PATH_VALUES,
    NODE_STATS,
    PATH_TEXTS,
)
from tradeloom.operators.reports import reports
from tradeloom.operators.sketches import estimate_distinct_count, distinct_sketch
from tradeloom.sources.workspace import materialize
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def _extract_rows(raw: DataFrame, reader: Reader) -> DataFrame:
    parsed_df = raw.select(
        "row_id", read_xml(reader, namespaces=False)("trade_msg").alias("found")
    )
    return parsed_df.select("row_id", F.inline("found"))


def build_node_table(raw: DataFrame) -> DataFrame:
    """List each document's attributes and non-empty text, with paths like ``/a[1]/b[2]/@id``."""
    return _extract_rows(raw, PATH_VALUES)


def profile_paths(raw: DataFrame) -> DataFrame:
    """Compute each path's occurrence counts, max repeats per parent and max value length."""
    return (
        _extract_rows(raw, NODE_STATS)
        .groupBy("node_path")
        .agg(
            F.sum("document_count").alias("document_count"),
            F.sum("node_count").alias("node_count"),
            F.max("max_per_parent").alias("max_per_parent"),
            F.sum("filled_count").alias("filled_count"),
            F.max("max_length").alias("max_length"),
        )
    )


def estimate_path_cardinality(raw: DataFrame) -> DataFrame:
    """Return the value count and approximate distinct count for each element path with text."""
    values_df = _extract_rows(raw, PATH_TEXTS)
    estimate = estimate_distinct_count(
        distinct_sketch(F.col("node_value")), at_most=F.count("*")
    )
    return values_df.groupBy("node_path").agg(
        F.count("*").alias("value_count"), estimate.alias("approx_distinct")
    )


def detect_schema_drift(
    raw: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Find the element paths each venue added or dropped since its previous week with reports."""
    weekly_paths_df = materialize(
        reports(raw, ["venue"], vocabulary, paths=ELEMENT_PATHS)
        .select("venue", week_start(F.col("arrived_at")).alias("week_start"), "paths")
        .dropna()
        .select("venue", "week_start", F.explode("paths").alias("node_path"))
        .groupBy("venue", "week_start", "node_path")
        .agg(F.count("*").alias("report_count"))
    )
    # Every report contains the root path, so filtering on it gives one row per venue and week.
    venue_window = Window.partitionBy("venue").orderBy("week_start")
    weeks_df = weekly_paths_df.where(
        F.col("node_path") == f"/{vocabulary.root}"
    ).select(
        "venue",
        "week_start",
        F.lag("week_start").over(venue_window).alias("previous_week"),
        F.lead("week_start").over(venue_window).alias("next_week"),
    )
    # Each path emits an "added" candidate for its week and a "dropped" candidate for the next.
    # If a week has both candidates, the path is unchanged and is filtered out.
    added_week = F.when(F.col("previous_week").isNotNull(), F.col("week_start"))
    candidates = F.stack(
        F.lit(2), added_week, F.lit("added"), "next_week", F.lit("dropped")
    )
    return (
        weekly_paths_df.join(weeks_df, ["venue", "week_start"])
        .select(
            "venue",
            "node_path",
            "report_count",
            candidates.alias("week_start", "drift"),
        )
        .dropna(subset="week_start")
        .groupBy("venue", "week_start", "node_path")
        .agg(
            F.max("drift").alias("drift"),
            F.max("report_count").alias("report_count"),
            F.count("*").alias("claims"),
        )
        .where(F.col("claims") == 1)
        .drop("claims")
    )
