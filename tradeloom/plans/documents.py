"""Jobs that convert whole XML documents to variants and query them by path."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.variants import text_at, value_at
from tradeloom.functions.xml_trees import restore_json
from tradeloom.operators import documents
from tradeloom.operators.documents import (
    DOCUMENT_COLUMN,
    ID_BRANCHES,
    PARTY_BRANCHES,
    PIVOT_ROLES,
)
from tradeloom.operators.raw_table import select_with_offsets
from tradeloom.sources import catalog
from tradeloom.sources.dataset import Dataset
from tradeloom.sources.workspace import new_temp_path
from tradeloom.sql_functions import register_functions
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary

PREVIEW_ROWS = 100

# Cast the root to a struct, because extracting it as a variant would copy the whole document.
BOTH_CONVERSIONS_SQL = """
    WITH converted AS (
        SELECT row_id, xml_to_variant(trade_msg) AS document, trade_message(trade_msg) AS message
        FROM {raw}
    ), opened AS (
        SELECT row_id, message, map_entries(
                   try_cast(document AS map<string, struct<`@fpmlVersion`: string>>)
               )[0] AS root
        FROM converted
    )
    SELECT row_id,
           root.key AS root_name,
           root.value.`@fpmlVersion` AS schema_version,
           message:murex_trade_id::string AS murex_trade_id,
           message:usi::string AS usi,
           array_size(map_keys(message::map<string, string>)) AS key_count
    FROM opened
"""


def _with_json_text(df: DataFrame) -> DataFrame:
    return df.withColumn(DOCUMENT_COLUMN, restore_json(DOCUMENT_COLUMN))


def trades_json_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every well-formed document as a variant, and return the snapshot as JSON text."""
    raw_df = Dataset(spark, data_dir).documents()
    snapshot = documents.write_snapshot(raw_df, new_temp_path(spark, "snapshot"))
    return _with_json_text(select_with_offsets(snapshot.documents, DOCUMENT_COLUMN))


def snapshot_table(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Save the converted documents as a catalog table, and query it by name for their IDs."""
    converted_df = documents.converted(Dataset(spark, data_dir).documents()).drop(
        "trade_msg"
    )
    table_name = f"trades_json_{uuid.uuid4().hex}"
    table_df = catalog.create_or_replace(
        converted_df, table_name, new_temp_path(spark, "catalog")
    )
    return select_with_offsets(
        table_df,
        *documents.extract_document_ids(F.col(DOCUMENT_COLUMN), vocabulary.root),
    )


def xml_to_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every well-formed document without writing the result."""
    converted_df = documents.converted(Dataset(spark, data_dir).documents())
    return _with_json_text(converted_df.select("row_id", DOCUMENT_COLUMN))


def side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's XML and converted JSON, which is null if the XML cannot be parsed."""
    raw_df = select_with_offsets(Dataset(spark, data_dir).documents(), "trade_msg")
    return _with_json_text(documents.with_document(raw_df))


def conversion_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview 100 arbitrary raw rows with their converted JSON. Only those rows are converted."""
    raw_df = select_with_offsets(
        Dataset(spark, data_dir).table("trades_stream"), "trade_msg"
    )
    return _with_json_text(documents.with_document(raw_df.limit(PREVIEW_ROWS)))


def party_pivot(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return one row per distinct document, with its IDs and five party roles as columns."""
    return documents.party_pivot(
        Dataset(spark, data_dir).documents(), root=vocabulary.root
    )


def json_path_query(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Extract typed event fields from each document by path. Missing fields are null."""
    return documents.event_summary(
        Dataset(spark, data_dir).documents(), vocabulary.root
    )


def document_headers(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Extract each header as JSON, plus its message ID scheme and creation timestamp as text."""
    header_args = (F.col(DOCUMENT_COLUMN), vocabulary.root, "header")
    return documents.converted(
        Dataset(spark, data_dir).documents(), ID_BRANCHES
    ).select(
        "row_id",
        restore_json(value_at(*header_args)).alias("header"),
        text_at(*header_args, "messageId", "@messageIdScheme").alias(
            "message_id_scheme"
        ),
        text_at(*header_args, "creationTimestamp").alias("created"),
    )


def document_ids(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Extract each document's correlation ID and message ID as unquoted text."""
    converted_df = documents.converted(
        Dataset(spark, data_dir).documents(), ID_BRANCHES
    )
    return converted_df.select(
        "row_id",
        *documents.extract_document_ids(F.col(DOCUMENT_COLUMN), vocabulary.root),
    )


def document_parties(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Explode each converted document into one row per party."""
    parties_df = documents.explode_parties(
        Dataset(spark, data_dir).documents(), vocabulary.root
    )
    return parties_df.select("row_id", "position", "party.*")


def parties_by_role(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return one row per party, with its code in its role's column and null in the others."""
    parties_df = documents.explode_parties(
        Dataset(spark, data_dir).documents(), vocabulary.root
    )
    return parties_df.select("row_id", "position", *PIVOT_ROLES)


def grouped_parties(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Aggregate party rows by document digest and IDs, counting the copies of each document."""
    raw_df = Dataset(spark, data_dir).documents()
    converted_df = documents.with_document_and_digest(
        raw_df, ID_BRANCHES | PARTY_BRANCHES
    )
    return (
        documents.explode_parties(
            converted_df.select(
                "*",
                *documents.extract_document_ids(
                    F.col(DOCUMENT_COLUMN), vocabulary.root
                ),
            ),
            vocabulary.root,
        )
        .groupBy("digest", "correlationid", "messageid")
        .agg(
            *[F.max(role).alias(role) for role in PIVOT_ROLES],
            F.count_if(F.col("position") == 1).alias("copies"),
        )
        .drop("digest")
    )


def sql_functions(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Run whole-document conversion and field extraction through registered SQL functions."""
    register_functions(spark, vocabulary, together=True)
    return spark.sql(BOTH_CONVERSIONS_SQL, raw=Dataset(spark, data_dir).documents())
