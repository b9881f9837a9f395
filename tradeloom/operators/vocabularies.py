"""Parse a feed that mixes several vocabularies, and report documents that match none of them."""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.text import null_if_empty
from tradeloom.functions.xml_readers import TAG, by_tag, read_xml, struct_of
from tradeloom.operators.messages import (
    message_parts_reader,
    message_sql,
    missing_key_sql,
)
from tradeloom.sources.tables import AppendTable, append_or_quarantine, new_batch_name
from tradeloom.vocabulary import Vocabulary

_AUDIT_SCHEMA = "row_id bigint, root_name string, root_namespace string, vocabulary string, reason string"
_MAX_ROOTS_PER_WARNING = 20


class UnknownVocabularyWarning(UserWarning):
    """Issued when well-formed documents have a root element that matches no vocabulary."""


def _root_columns(tag: Column) -> dict[str, Column]:
    namespace = null_if_empty(F.regexp_extract(tag, r"(?s)\A\{(.*)\}", 1))
    return {"root_name": F.substring_index(tag, "}", -1), "root_namespace": namespace}


def parse_by_vocabulary(
    raw_df: DataFrame, vocabularies: Mapping[str, Vocabulary]
) -> DataFrame:
    """Add each row's root name and namespace, matching ``vocabulary`` name and parsed ``message``.

    Rows without a message have a ``reason`` of ``malformed``, ``unknown`` or ``rejected``.
    Each document is parsed once, regardless of the number of vocabularies.
    """
    names_by_tag = {
        vocabulary.root_tag: name for name, vocabulary in vocabularies.items()
    }
    if not names_by_tag or len(names_by_tag) < len(vocabularies):
        raise ValueError(
            "vocabularies are needed, and each with a root or namespace of its own"
        )
    readers = {
        tag: message_parts_reader(vocabularies[name])
        for tag, name in names_by_tag.items()
    }
    parsed_xml = read_xml(struct_of(root=TAG, parts=by_tag(readers)))("trade_msg")
    name_lookup = F.map_from_arrays(
        F.lit(list(names_by_tag)), F.lit(list(names_by_tag.values()))
    )
    reason = (
        F.when(F.col("root").isNull(), "malformed")
        .when(F.col("parts").isNull(), "unknown")
        .when(
            F.expr(missing_key_sql("parts")).isNotNull() | F.isnull("parts.parties"),
            "rejected",
        )
    )
    new_columns = {
        **_root_columns(F.col("root")),
        "vocabulary": name_lookup[F.col("root")],
        "message": F.when(
            reason.isNull(), F.to_variant_object(F.expr(message_sql("parts")))
        ),
        "reason": reason,
    }
    flattened_df = raw_df.withColumn("_read", parsed_xml).select(
        *raw_df.columns, "_read.*"
    )
    return flattened_df.withColumns(new_columns).drop("root", "parts")


def _warn_unknown_roots(unknown_df: DataFrame) -> None:
    root_counts_df = unknown_df.groupBy("root_name", "root_namespace").count()
    sorted_df = root_counts_df.orderBy(F.desc("count"), "root_name", "root_namespace")
    if top_roots := sorted_df.take(_MAX_ROOTS_PER_WARNING):
        summary = "; ".join(
            f"{n} with root {name} in {namespace}" for name, namespace, n in top_roots
        )
        warnings.warn(
            f"documents match no vocabulary: {summary}", UnknownVocabularyWarning, 3
        )


def warn_unexpected_roots(raw_df: DataFrame, vocabulary: Vocabulary) -> None:
    """Warn about the most frequent root elements that don't match the vocabulary, with counts."""
    tags_df = raw_df.select(read_xml(TAG)("trade_msg").alias("tag"))
    _warn_unknown_roots(
        tags_df.where(F.col("tag") != vocabulary.root_tag).withColumns(
            _root_columns(F.col("tag"))
        )
    )


def write_by_vocabulary(
    raw_df: DataFrame, vocabularies: Mapping[str, Vocabulary], path: str
) -> DataFrame:
    """Append parsed messages to the table at ``path`` and all other rows to its quarantine table.

    Warns about root elements that match no vocabulary. Returns the union of both tables, with an
    ``outcome`` column holding ``parsed`` or the quarantine reason.
    """
    table = AppendTable(raw_df.sparkSession, path, f"{_AUDIT_SCHEMA}, message variant")
    quarantine = AppendTable(
        raw_df.sparkSession, f"{path}_quarantine", f"{_AUDIT_SCHEMA}, trade_msg string"
    )
    rejected_payload = F.when(F.col("reason").isNotNull(), F.col("trade_msg"))
    parsed_df = parse_by_vocabulary(raw_df, vocabularies).withColumn(
        "trade_msg", rejected_payload
    )
    append_or_quarantine(parsed_df, table, quarantine, new_batch_name())

    _warn_unknown_roots(quarantine.read().where("reason = 'unknown'"))
    combined_df = table.read().unionByName(
        quarantine.read().drop("trade_msg"), allowMissingColumns=True
    )
    return combined_df.withColumnRenamed("reason", "outcome").fillna(
        {"outcome": "parsed"}
    )
