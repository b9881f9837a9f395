"""Deduplicate reports and enrich them with party names for downstream consumers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.reports import reports, with_fields
from tradeloom.sources.tables import AppendTable, append_or_quarantine
from tradeloom.streaming.job import StreamJob, get_state_partition_settings
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary

MESSAGE_KEY = ("sender", "message_id")
DELIVERED_FIELDS = (*MESSAGE_KEY, "trade_id", "sequence_no", "notional")
DELIVERED_SCHEMA = (
    "sender string, message_id string, row_id bigint,"
    " trade_id string, sequence_no int, notional decimal(17,2)"
)
QUARANTINE_SCHEMA = "row_id bigint, reason string"

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _deduplicate_arrow_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows by key within each Arrow batch.

    Streaming deduplication has no map-side step, so without this every duplicate of a message
    resent in bulk would be shuffled to the same task.
    """
    key_names = list(keys)

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = pa.array(range(batch.num_rows), pa.int64())
            indexed_keys = pa.table(batch.select(key_names)).append_column(
                "place", row_indices
            )
            first_indices = indexed_keys.group_by(
                key_names, use_threads=False
            ).aggregate([("place", "min")])
            yield batch.take(first_indices["place_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)


class MessageDeduplicator(StreamJob):
    """Emits the first message per sender and message ID, however late its duplicates arrive.

    Without a watermark, the state holds one key for every message ever seen, so it is stored in
    RocksDB rather than in executor memory.
    """

    name = "first_copies"

    def __init__(
        self,
        raw: DataFrame,
        table: str,
        progress: str,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
        state_partitions: int | None = None,
    ):
        reason = F.when(~F.col("is_report"), "no_report").when(
            F.col("message_id").isNull(), "no_message_id"
        )
        # Key quarantined rows by row ID so they are never dropped as duplicates.
        quarantine_key = F.when(reason.isNotNull(), F.col("row_id"))
        df = with_fields(
            raw.select("row_id", "trade_msg"), DELIVERED_FIELDS, vocabulary
        ).select(
            "row_id",
            *DELIVERED_FIELDS,
            reason.alias("reason"),
            quarantine_key.alias("own_key"),
        )
        keys = [*MESSAGE_KEY, "own_key"]
        super().__init__(
            _deduplicate_arrow_batches(df, keys).dropDuplicates(keys).drop("own_key"),
            progress,
        )
        partition_settings = get_state_partition_settings(self.spark, state_partitions)
        self.settings = {
            **self.settings,
            **_ROCKSDB_STATE_SETTINGS,
            **partition_settings,
        }
        self.table = AppendTable(self.spark, table, DELIVERED_SCHEMA)
        self.set_aside = AppendTable(
            self.spark, f"{table}_set_aside", QUARANTINE_SCHEMA
        )

    def write_batch(self, df: DataFrame, batch_name: str) -> None:
        append_or_quarantine(df, self.table, self.set_aside, batch_name)


def with_party_names(reports_df: DataFrame, directory: DataFrame) -> DataFrame:
    """Look up each report's ``party1`` and ``broker`` in the party directory."""
    portfolios_df = directory.selectExpr(
        "party_code AS party1",
        "true AS party1_known",
        "party_name AS party1_name",
        "parent_code AS party1_parent",
    )
    brokers_df = directory.selectExpr(
        "party_code AS broker", "party_name AS broker_name"
    )
    enriched_df = reports_df.join(portfolios_df, "party1", "left").join(
        brokers_df, "broker", "left"
    )
    return enriched_df.select(
        "row_id", "trade_id", *portfolios_df.columns, *brokers_df.columns
    ).fillna({"party1_known": False})


class PartyEnrichment(StreamJob):
    """Appends reports enriched with portfolio name, portfolio owner and broker name."""

    name = "party_enrichment"

    def __init__(
        self,
        raw: DataFrame,
        table: str,
        progress: str,
        directory: DataFrame,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    ):
        super().__init__(
            reports(raw, ["trade_id", "party1", "broker"], vocabulary), progress
        )
        self.directory = directory
        schema = with_party_names(self.source, directory).schema.toDDL()
        self.table = AppendTable(self.spark, table, schema)

    def write_batch(self, df: DataFrame, batch_name: str) -> None:
        # A batch join lets Spark broadcast a small party directory or handle skew for a large one.
        self.table.append(with_party_names(df, self.directory), batch_name)
