"""Data quality checks for invalid fields, broken references, duplicates and parser mismatches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.columns import with_columns_no_pushdown
from tradeloom.functions.strict_json import parse_variant
from tradeloom.functions.text import trim_to_null
from tradeloom.functions.xml_readers import first, read_xml, struct_of
from tradeloom.functions.xml_trees import attribute_values, fingerprint
from tradeloom.operators.documents import (
    PARTY_BRANCHES,
    max_code_for_role,
    extract_parties,
)
from tradeloom.operators.messages import parse_messages
from tradeloom.operators.reports import reports
from tradeloom.vocabulary import DEFAULT_VOCABULARY, PARTY_ROLES, Vocabulary

KEY_FIELDS = (
    "message_id",
    "created_at",
    "sequence_no",
    "trade_id",
    "uti",
    "party1",
    "party2",
    "notional",
    "end_date",
)
FIELD_STATES = ("absent", "empty", "invalid", "valid")


def profile_field_quality(
    raw: DataFrame,
    names: Sequence[str] = KEY_FIELDS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Count absent, empty, invalid and valid values for each sender and report field."""
    fields = vocabulary.fields()

    def classify_field(name: str) -> Column:
        text = F.col("texts")[name]
        state = (
            F.when(text.isNull(), "absent")
            .when(trim_to_null(text).isNull(), "empty")
            .when(fields[name].value(text).isNull(), "invalid")
            .otherwise("valid")
        )
        return F.struct(F.lit(name).alias("field_name"), state.alias("state"))

    text_reader = struct_of(**{name: first(fields[name].path) for name in names})
    counts = [
        F.count_if(F.col("state") == state).alias(f"{state}_count")
        for state in FIELD_STATES
    ]
    return (
        reports(raw, ["sender"], vocabulary, texts=text_reader)
        .select("sender", F.inline(F.array(*map(classify_field, names))))
        .groupBy("sender", "field_name")
        .agg(*counts)
    )


def find_broken_references(raw: DataFrame) -> DataFrame:
    """Find dangling ``href`` references and duplicate ``id`` values within each document."""
    link_reader = struct_of(ids=attribute_values("id"), hrefs=attribute_values("href"))
    ids = F.col("links.ids")
    hrefs = F.col("links.hrefs")
    has_duplicate_ids = F.size(F.array_distinct(ids)) < F.size(ids)
    has_dangling_refs = F.size(F.array_except(hrefs, ids)) > 0
    occurrences = F.posexplode(F.concat(ids, hrefs)).alias("place", "xml_id")
    return (
        raw.select(
            "row_id",
            read_xml(link_reader, namespaces=False)("trade_msg").alias("links"),
        )
        # Nearly all documents are valid, so filter them out before the shuffle.
        .where(has_duplicate_ids | has_dangling_refs)
        .select("row_id", F.size(ids).alias("id_total"), occurrences)
        .groupBy("row_id", "xml_id")
        .agg(
            F.count_if(F.col("place") < F.col("id_total")).alias("ids"),
            F.count("*").alias("uses"),
        )
        .where(F.col("ids") != 1)
        .select(
            "row_id",
            F.when(F.col("ids") == 0, "dangling")
            .otherwise("repeated")
            .alias("problem"),
            "xml_id",
            F.coalesce(F.nullifzero("ids"), "uses").cast("int").alias("occurrences"),
        )
    )


def find_duplicate_documents(raw: DataFrame) -> DataFrame:
    """Find groups of rows with the same document content, ignoring serialization differences."""
    digests = raw.select(
        "row_id",
        read_xml(fingerprint())("trade_msg").alias("content"),
        F.unhex(F.sha2("trade_msg", 256)).alias("spelling"),
    )
    return (
        digests.dropna(subset="content")
        .groupBy("content")
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count("*").alias("copies"),
            F.count_distinct("spelling").alias("spellings"),
        )
        .where(F.col("copies") > 1)
        .drop("content")
    )


def find_party_role_mismatches(
    raw: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Find party roles whose values differ between a document's pivot and its flat message.

    The pivot uses a role's maximum trimmed ``partyId`` and matches element names literally. The
    message uses the untrimmed first child of the role's last party and resolves namespaces.
    """
    comparisons = [
        F.struct(
            F.lit(role).alias("party_role"),
            max_code_for_role(F.col("parties"), role).alias("pivot_value"),
            F.col("message")[role].alias("parsed_value"),
        )
        for role in PARTY_ROLES.values()
    ]
    parsed = parse_messages(raw, vocabulary, convert=PARTY_BRANCHES).where(
        F.col("reason").isNull()
    )
    return (
        with_columns_no_pushdown(parsed, document=parse_variant(F.col("converted")))
        .select(
            "row_id",
            "message",
            extract_parties(F.col("document"), vocabulary.root).alias("parties"),
        )
        .select("row_id", F.inline(F.array(*comparisons)))
        .where(~F.col("pivot_value").eqNullSafe(F.col("parsed_value")))
    )
