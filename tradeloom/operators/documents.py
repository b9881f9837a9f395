"""Schemaless conversion of whole XML documents to variants, and path-based queries over them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.columns import with_columns_no_pushdown
from tradeloom.functions.strict_json import parse_variant
from tradeloom.functions.text import as_count, as_date, as_boolean
from tradeloom.functions.variants import items_at, type_at, string_at, text_at, value_at
from tradeloom.functions.xml_readers import read_xml, struct_of
from tradeloom.functions.xml_trees import Branches, fingerprint, json_text
from tradeloom.session import tuned
from tradeloom.sources.tables import replace_partitioned
from tradeloom.vocabulary import DEFAULT_VOCABULARY

DOCUMENT_COLUMN = "trade_msg_json"
ROOT = DEFAULT_VOCABULARY.root

# Pivot column -> party role.
PIVOT_ROLES = {
    "party1": "party1",
    "party2": "party2",
    "party_clearingdco": "clearingDCO",
    "party_clearingbroker1": "clearingBroker1",
    "party_tradesource": "tradeSource",
}

# The report branches read by `extract_document_ids`, `extract_parties` and `event_summary`.
ID_BRANCHES = {"correlationId": None, "header": None}
PARTY_BRANCHES = {"party": None}
EVENT_BRANCHES = {
    **dict.fromkeys(["header", "sequenceNumber", "asOfDate", "originatingEvent"]),
    "trade": {"tradeHeader": {"execution": None}, "swap": {"swapStream": {}}},
}


def xml_to_variant(xml: Column | str, branches: Branches | None = None) -> Column:
    """Convert XML to a variant whose leaves are all strings, or null if the XML is malformed.

    Spark's built-in schemaless conversion drops the root's name and turns ``007`` into ``7``. Pass
    ``branches`` to convert only the parts of the document that a query needs.
    """
    return parse_variant(read_xml(json_text(branches), namespaces=False)(xml))


def with_document(rows: DataFrame, branches: Branches | None = None) -> DataFrame:
    """Add the converted document to raw rows. Snapshot rows already have it and are unchanged."""
    if DOCUMENT_COLUMN in rows.columns:
        return rows
    return with_columns_no_pushdown(
        rows, **{DOCUMENT_COLUMN: xml_to_variant("trade_msg", branches)}
    )


def with_document_and_digest(
    rows: DataFrame, branches: Branches | None = None
) -> DataFrame:
    """Add the converted document and a ``digest`` of its full content for deduplication."""
    if DOCUMENT_COLUMN in rows.columns:
        return rows.withColumn(
            "digest", F.unhex(F.sha2(F.to_json(DOCUMENT_COLUMN), 256))
        )
    reader = struct_of(
        text=json_text(branches), digest=fingerprint(unlike_children_commute=True)
    )
    parsed = rows.withColumn("_read", read_xml(reader, namespaces=False)("trade_msg"))
    new_columns = {
        DOCUMENT_COLUMN: parse_variant(F.col("_read.text")),
        "digest": F.col("_read.digest"),
    }
    return with_columns_no_pushdown(parsed, **new_columns).drop("_read")


def converted(rows: DataFrame, branches: Branches | None = None) -> DataFrame:
    """Return the raw or snapshot rows whose document was converted successfully."""
    return with_document(rows, branches).where(F.col(DOCUMENT_COLUMN).isNotNull())


class Snapshot(NamedTuple):
    """The stored converted documents, and the raw rows that failed conversion."""

    documents: DataFrame
    set_aside: DataFrame


def write_snapshot(raw_df: DataFrame, path: str, shred: bool = False) -> Snapshot:
    """Create or replace the table of converted documents at ``path``, in one pass.

    If the run fails, the previous snapshot is preserved. With ``shred``, common paths are stored as
    separate Parquet columns. That speeds up queries on a few paths, but makes reading whole
    documents several times slower.
    """
    reject_reason = (
        F.when(F.col("trade_msg").isNull(), "null_payload")
        .when(F.col("json_text").isNull(), "malformed")
        .when(F.col(DOCUMENT_COLUMN).isNull(), "exceeds_variant_limits")
    )
    rows = (
        raw_df.withColumn(
            "json_text", read_xml(json_text(), namespaces=False)("trade_msg")
        )
        .withColumn(DOCUMENT_COLUMN, parse_variant(F.col("json_text")))
        .select(
            "row_id",
            "record_metadata",
            DOCUMENT_COLUMN,
            F.when(reject_reason.isNotNull(), F.col("trade_msg")).alias("trade_msg"),
            F.coalesce(reject_reason, F.lit("converted")).alias("outcome"),
        )
    )
    shredding_conf = {"spark.sql.variant.inferShreddingSchema": str(shred).lower()}
    with tuned(raw_df.sparkSession, shredding_conf):
        table = replace_partitioned(rows, path, "outcome")

    is_converted = F.col("outcome") == "converted"
    return Snapshot(
        table.where(is_converted).select("row_id", "record_metadata", DOCUMENT_COLUMN),
        table.where(~is_converted)
        .drop(DOCUMENT_COLUMN)
        .withColumnRenamed("outcome", "reason"),
    )


def flatten(rows: DataFrame, output_column: str, *path: str | int) -> DataFrame:
    """Explode the document's items at ``path`` into ``output_column`` and a 1-based ``position``."""
    items = F.posexplode(items_at(F.col(DOCUMENT_COLUMN), *path)).alias(
        "position", output_column
    )
    return rows.select("*", items).withColumn("position", F.col("position") + 1)


def extract_document_ids(document: Column, root: str = ROOT) -> list[Column]:
    """Extract ``correlationid`` and ``messageid`` from a converted report."""
    return [
        text_at(document, root, "correlationId", "#text").alias("correlationid"),
        text_at(document, root, "header", "messageId", "#text").alias("messageid"),
    ]


def role_and_code(party: Column) -> Column:
    """Return a struct of a converted party's ``role`` and ``code``."""
    return F.struct(
        text_at(party, "@id").alias("role"),
        text_at(party, "partyId", "#text").alias("code"),
    )


def extract_parties(document: Column, root: str = ROOT) -> Column:
    """Extract the role and code of each party in a converted report."""
    return F.transform(items_at(document, root, "party"), role_and_code)


def code_if_role(party: Column, role: str) -> Column:
    """Return the party's code if it has the given role, otherwise null."""
    return F.when(party["role"] == role, party["code"])


def max_code_for_role(parties: Column, role: str) -> Column:
    """Return the maximum code among the parties with the given role, or null if there is none."""
    return F.array_max(F.transform(parties, lambda party: code_if_role(party, role)))


def explode_parties(rows: DataFrame, root: str = ROOT) -> DataFrame:
    """Explode each document into one row per ``party``, copying its code to its role's column."""
    parties = flatten(with_document(rows, PARTY_BRANCHES), "party", root, "party")
    role_columns = {
        name: code_if_role(F.col("party"), role) for name, role in PIVOT_ROLES.items()
    }
    return parties.withColumn("party", role_and_code(F.col("party"))).withColumns(
        role_columns
    )


def party_pivot(
    rows: DataFrame, include_document: bool = False, root: str = ROOT
) -> DataFrame:
    """Return one row per distinct report that has parties, with its IDs and five role columns.

    ``rows`` is the raw table or its snapshot. Roles are pivoted within the row, so the only
    shuffle is the one that deduplicates documents, keeping the smallest ``row_id``.
    """
    document = F.col(DOCUMENT_COLUMN)
    pivoted = (
        with_document_and_digest(
            rows, None if include_document else ID_BRANCHES | PARTY_BRANCHES
        )
        .where(value_at(document, root, "party").isNotNull())
        .withColumn("parties", extract_parties(document, root))
        .select(
            "row_id",
            document,
            "digest",
            *extract_document_ids(document, root),
            *[
                max_code_for_role(F.col("parties"), role).alias(name)
                for name, role in PIVOT_ROLES.items()
            ],
        )
    )
    columns = ["correlationid", "messageid", *PIVOT_ROLES]
    deduplicated = pivoted.groupBy("digest", *columns).agg(
        F.min("row_id").alias("row_id"), F.first(document).alias(DOCUMENT_COLUMN)
    )
    return deduplicated.select(
        "row_id", *columns, *([DOCUMENT_COLUMN] if include_document else [])
    )


def event_summary(rows: DataFrame, root: str = ROOT) -> DataFrame:
    """Extract typed event fields from each converted document. Missing paths yield null."""

    def get_string(*path: str | int) -> Column:
        return string_at(F.col(DOCUMENT_COLUMN), root, *path)

    send_to = (F.col(DOCUMENT_COLUMN), root, "header", "sendTo")
    send_to_count = F.when(type_at(*send_to) == "null", 0).otherwise(
        F.size(items_at(*send_to))
    )
    return converted(rows, EVENT_BRANCHES).select(
        "row_id",
        get_string("originatingEvent", "#text").alias("event_text"),
        as_count(get_string("sequenceNumber")).alias("sequence_no"),
        as_date(get_string("asOfDate")).alias("as_of_date"),
        get_string("trade", "swap", "swapStream", 1, "@id").alias("second_leg_id"),
        as_boolean(
            get_string("trade", "tradeHeader", "execution", "@electronic")
        ).alias("electronic"),
        send_to_count.alias("send_to_count"),
    )
