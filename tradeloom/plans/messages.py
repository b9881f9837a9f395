"""Jobs that extract selected fields from raw rows into flat messages and the nine trade columns."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.text import null_if_empty
from tradeloom.functions.variants import text_at
from tradeloom.operators import messages
from tradeloom.operators.messages import TRADE_COLUMNS, with_message_values
from tradeloom.operators.reports import reports
from tradeloom.operators.vocabularies import write_by_vocabulary
from tradeloom.plans.documents import PREVIEW_ROWS
from tradeloom.sources import catalog, schemas
from tradeloom.sources.dataset import Dataset
from tradeloom.sources.tables import replace_table
from tradeloom.sources.workspace import materialize, new_temp_path
from tradeloom.sql_functions import register_functions
from tradeloom.streaming.derived import DerivedTableDefinition, DerivedTable
from tradeloom.streaming.feed import Feed
from tradeloom.streaming.parse import IncrementalParse
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary

FORMER_VOCABULARY = replace(DEFAULT_VOCABULARY, namespace="urn:example:reporting-old")
VOCABULARIES = {
    "reporting": DEFAULT_VOCABULARY,
    "confirmation": Vocabulary(
        namespace="urn:example:confirmation",
        booking_scheme="urn:example:contract-id",
        uti_scheme="urn:example:usi",
        issuer_scheme="urn:example:issuer",
    ),
}

ACCEPTED_MESSAGES_SQL = """
    SELECT * FROM (SELECT row_id, trade_message(trade_msg) AS message FROM {raw})
    WHERE message IS NOT NULL
"""


def extract_stored_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nine trade columns from each stored message."""
    return DerivedTableDefinition().apply(
        Dataset(spark, data_dir).table("stored_messages")
    )


def trades_newest_first(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Parse raw XML into the nine trade columns in one batch query, sorted newest first."""
    accepted_df = messages.accepted_messages(
        Dataset(spark, data_dir).documents(), vocabulary
    )
    trades_df = with_message_values(accepted_df).select("row_id", *TRADE_COLUMNS)
    return messages.sort_by_trade_date_desc(trades_df, "row_id").select(
        "row_id", "sort_position", *TRADE_COLUMNS
    )


def messages_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and number all stored messages by their ``trade_date`` field, descending."""
    stored_df = Dataset(spark, data_dir).table("stored_messages")
    with_date_df = with_message_values(stored_df, {"trade_date": "trade_date"})
    sorted_df = messages.sort_by_trade_date_desc(with_date_df, "stored_id")
    return sorted_df.select("stored_id", "sort_position", "trade_date", "message")


def stored_trades_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine trade columns of the stored messages, sorted by ``trade_date`` descending."""
    trades_df = materialize(extract_stored_trades(spark, data_dir))
    return trades_df.orderBy(F.desc_nulls_last("trade_date"), "stored_id")


def parsed_messages_newest_first(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Parse messages from the raw table and sort them by their ``trade_date`` field, descending."""
    accepted_df = messages.accepted_messages(
        Dataset(spark, data_dir).documents(), vocabulary
    )
    message = F.to_variant_object("message").alias("message")
    parsed_df = materialize(accepted_df.select("row_id", message))
    sorted_df = parsed_df.orderBy(
        text_at(F.col("message"), "trade_date").desc_nulls_last(), "row_id"
    )
    return sorted_df.withColumn("message", F.to_json("message"))


def message_preview(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Preview the message or rejection reason for 100 arbitrary raw rows, parsing only those."""
    sample_df = Dataset(spark, data_dir).table("trades_stream").limit(PREVIEW_ROWS)
    message = F.to_json(F.to_variant_object("message")).alias("message")
    return messages.parse_messages(sample_df, vocabulary).select(
        "row_id", message, "reason"
    )


def _extract_message_parts(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary
) -> DataFrame:
    parts_reader = messages.message_parts_reader(vocabulary)
    reports_df = reports(
        Dataset(spark, data_dir).documents(), [], vocabulary, parts=parts_reader
    )
    return reports_df.select("row_id", "parts.*")


def extract_creation_times(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Extract each report's raw creation time: the first text at a namespace-qualified path."""
    trade_date = null_if_empty(F.col("trade_date")).alias("trade_date")
    return _extract_message_parts(spark, data_dir, vocabulary).select(
        "row_id", trade_date
    )


def extract_identifiers(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Extract each report's three identifiers verbatim, selecting each by its scheme attribute."""
    keys = ("murex_trade_id", "usinamespace", "usi")
    id_columns = [null_if_empty(F.col(key)).alias(key) for key in keys]
    return _extract_message_parts(spark, data_dir, vocabulary).select(
        "row_id", *id_columns
    )


def extract_parties(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """For each role in a report, extract the first child's text from the last party in that role."""
    entries_df = _extract_message_parts(spark, data_dir, vocabulary).select(
        "row_id", F.explode("parties")
    )
    party_text = null_if_empty(F.col("value")).alias("party_text")
    return entries_df.select("row_id", F.col("key").alias("party_role"), party_text)


def extract_trade_messages(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Extract each accepted report's flat message in one batch query, one row per key."""
    accepted_df = messages.accepted_messages(
        Dataset(spark, data_dir).documents(), vocabulary
    )
    return messages.explode_message_entries(accepted_df)


def insert_messages(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Create a message table in the catalog, populate it from a SQL query, and list its entries."""
    register_functions(spark, vocabulary)
    table_name = f"trade_message_{uuid.uuid4().hex}"
    catalog.create_empty(
        spark, table_name, new_temp_path(spark, "catalog"), schemas.MESSAGES
    )
    accepted_df = spark.sql(
        ACCEPTED_MESSAGES_SQL, raw=Dataset(spark, data_dir).documents()
    )
    return messages.explode_message_entries(catalog.insert(accepted_df, table_name))


def _run_incremental_parse(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary
) -> IncrementalParse:
    work_dir = new_temp_path(spark, "parse")
    raw_df = Dataset(spark, data_dir).document_stream()
    return IncrementalParse(
        raw_df, f"{work_dir}/messages", f"{work_dir}/progress", vocabulary
    ).drain()


def incremental_parse(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Parse new raw rows, append them to the message table, and list its entries."""
    return messages.explode_message_entries(
        _run_incremental_parse(spark, data_dir, vocabulary).table.read()
    )


def idle_parse(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Rerun the parse job with no new input to show that it adds no messages and logs no run."""

    def count_messages_and_runs(job: IncrementalParse, label: str) -> DataFrame:
        run_count = job.run_log.read().agg(F.count("*")).scalar().alias("runs_logged")
        counts_df = job.table.read().agg(F.count("*").alias("messages"))
        return counts_df.select(F.lit(label).alias("moment"), "messages", run_count)

    parse_job = _run_incremental_parse(spark, data_dir, vocabulary)
    return count_messages_and_runs(parse_job, "after_load").union(
        count_messages_and_runs(parse_job.drain(), "after_idle_run")
    )


def parse_quarantine(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Quarantine and list raw rows that produce no message, so they don't fail the load."""
    parsed_df = messages.parse_messages(
        Dataset(spark, data_dir).documents(), vocabulary
    )
    rejected_df = parsed_df.dropna(subset="reason").drop("message")
    payload_bytes = F.octet_length("trade_msg").alias("payload_bytes")
    quarantine_df = replace_table(rejected_df, new_temp_path(spark, "quarantine"))
    return quarantine_df.select("row_id", "reason", "missing_key", payload_bytes)


def quarantine_replay(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Reparse quarantined rows using the legacy namespace, and flag those that are recovered."""
    legacy_vocabulary = replace(vocabulary, namespace=FORMER_VOCABULARY.namespace)
    replayed_df = _run_incremental_parse(spark, data_dir, vocabulary).replay(
        legacy_vocabulary
    )
    output_fields = {key: key for key in ("murex_trade_id", "usi", "party1")}
    is_recovered = F.col("message").isNotNull().alias("recovered")
    return with_message_values(replayed_df, output_fields).select(
        "row_id", is_recovered, *output_fields
    )


def vocabulary_feed(
    spark: SparkSession,
    data_dir: str,
    vocabularies: Mapping[str, Vocabulary] = VOCABULARIES,
) -> DataFrame:
    """Parse each document with the vocabulary matching its root, and report every row's outcome."""
    raw_df = Dataset(spark, data_dir).documents()
    table_path = f"{new_temp_path(spark, 'parse')}/messages"
    output_fields = {
        key: key for key in ("trade_date", "murex_trade_id", "usi", "usinamespace")
    }
    output_fields |= {key: key for key in ("party1", "party2")}
    outcomes_df = with_message_values(
        write_by_vocabulary(raw_df, vocabularies, table_path), output_fields
    )
    return outcomes_df.select(
        "row_id", "root_namespace", "vocabulary", "outcome", *output_fields
    )


def derived_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the nine-column trade table derived from the message table."""
    stored_df = Dataset(spark, data_dir).stream("stored_messages")
    return DerivedTable(stored_df, new_temp_path(spark, "derived")).refresh()


def _run_feed(spark: SparkSession, data_dir: str, vocabulary: Vocabulary) -> Feed:
    records_df = Dataset(spark, data_dir).stream("topic_records")
    return Feed(records_df, new_temp_path(spark, "feed"), vocabulary=vocabulary).drain()


def topic_to_export(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Run the end-to-end pipeline from topic records to XML files, and read the files back."""
    return (
        _run_feed(spark, data_dir, vocabulary)
        .export(new_temp_path(spark, "export"))
        .read()
    )


def layer_counts(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Run the pipeline and count rows per layer to show that each topic record is accounted for."""
    records_df = Dataset(spark, data_dir).table("topic_records")
    return _run_feed(spark, data_dir, vocabulary).layer_counts(records_df)
