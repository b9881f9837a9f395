"""Maintain a table of each trade's current state by merging in new reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.variants import string_at
from tradeloom.operators.envelopes import (
    PAYLOAD_KEY,
    parse_envelopes,
    drop_redeliveries,
)
from tradeloom.operators.ordering import max_row_per_key
from tradeloom.operators.reports import (
    STATUS_FIELDS,
    VERSION_KEY,
    current_reports,
    with_fields,
)
from tradeloom.sources import schemas
from tradeloom.sources.tables import KeyedTable
from tradeloom.sources.workspace import materialize
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary

STATE_FIELDS = (
    *VERSION_KEY,
    *STATUS_FIELDS,
    "party1",
    "party2",
    "notional",
    "currency",
)
STATE_SCHEMA = (
    "trade_id string, sequence_no int, event_name string, clearing_status string,"
    " party1 string, party2 string, notional decimal(17,2), currency string"
)
_PRECEDENCE_COLUMNS = ("sequence_no", "create_time", "partition_id", "record_offset")


class TradeState:
    """State table with one row per trade. Merges are atomic, so a failed one changes nothing."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    ):
        self.vocabulary = vocabulary
        self.table = KeyedTable(spark, path, STATE_SCHEMA, ["trade_id"])
        self.set_aside = KeyedTable(
            spark,
            f"{path}_set_aside",
            f"{schemas.TOPIC_RECORDS}, reason string",
            schemas.RECORD_POSITION_KEY,
        )

    def load(self, raw: DataFrame) -> None:
        """Upsert the current report of each trade in the raw table."""
        self.table.upsert(
            current_reports(raw, STATE_FIELDS, self.vocabulary).select(*STATE_FIELDS)
        )

    def merge(self, records_df: DataFrame) -> DataFrame:
        """Upsert reports from topic records: insert new trades and apply higher sequence numbers.

        Records without a valid report are quarantined in ``set_aside``. Returns the merged table
        with each trade's ``merge_action``: ``inserted``, ``updated`` or ``kept``.
        """
        incoming_df = materialize(self._read(records_df))
        invalid_df = incoming_df.dropna(subset="reason").select(
            *records_df.columns, "reason"
        )
        self.set_aside.upsert(drop_redeliveries(invalid_df))

        valid_df = incoming_df.where(F.col("reason").isNull()).select(
            *STATE_FIELDS, *_PRECEDENCE_COLUMNS[1:]
        )
        existing_df = self.table.read().select(
            "trade_id", F.col("sequence_no").alias("held")
        )
        change_action = F.when(F.col("held").isNull(), "inserted").otherwise("updated")
        changes_df = materialize(
            max_row_per_key(valid_df, ["trade_id"], _PRECEDENCE_COLUMNS)
            .join(existing_df, "trade_id", "left")
            .where(F.col("held").isNull() | (F.col("sequence_no") > F.col("held")))
            .select(*STATE_FIELDS, change_action.alias("merge_action"))
        )
        self.table.upsert(changes_df.drop("merge_action"))

        actions_df = changes_df.select("trade_id", "merge_action")
        merged_df = self.table.read().join(actions_df, "trade_id", "left")
        merge_action = F.coalesce("merge_action", F.lit("kept")).alias("merge_action")
        return merged_df.select("trade_id", merge_action, *STATE_FIELDS[1:])

    def _read(self, records_df: DataFrame) -> DataFrame:
        """Parse each record's state fields, with a ``reason`` and the raw bytes if invalid."""
        envelopes_df = parse_envelopes(records_df)
        payloads_df = envelopes_df.withColumn(
            "trade_msg", string_at(F.col("envelope"), PAYLOAD_KEY)
        )
        reason = (
            F.when(F.col("reason").isNotNull(), F.col("reason"))
            .when(~F.col("is_report"), "no_report")
            .when(F.col("trade_id").isNull(), "no_trade_id")
            .when(F.col("sequence_no").isNull(), "no_sequence_number")
        )
        return (
            with_fields(payloads_df.drop("envelope"), STATE_FIELDS, self.vocabulary)
            .withColumn("reason", reason)
            .withColumn(
                "record_value",
                F.when(F.col("reason").isNotNull(), F.col("record_value")),
            )
            .select(*records_df.columns, *STATE_FIELDS, "reason")
        )
