"""Incremental parsing of raw rows into messages, with replay of quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.times import MINUTE
from tradeloom.operators.messages import parse_messages
from tradeloom.operators.runs import PARSE_TASK
from tradeloom.sources import schemas
from tradeloom.sources.tables import AppendTable, append_or_quarantine
from tradeloom.sources.workspace import materialize
from tradeloom.streaming.job import RunLog, StreamJob
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary

QUARANTINE_SCHEMA = f"{schemas.RAW}, reason string, missing_key string"


class IncrementalParse(StreamJob):
    """Parses each new raw row and appends the result to the message table.

    Rows that fail to parse are quarantined in full. In ``strict`` mode they fail the run
    instead, and nothing from that batch is committed.
    """

    name = PARSE_TASK

    def __init__(
        self,
        raw: DataFrame,
        table: str,
        progress: str,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
        strict: bool = False,
        interval_seconds: float = MINUTE,
        run_log: RunLog | None = None,
    ):
        run_log = run_log or RunLog(raw.sparkSession, f"{table}_runs")
        super().__init__(raw, progress, interval_seconds, run_log)
        self.vocabulary = vocabulary
        self.strict = strict
        self.table = AppendTable(self.spark, table, schemas.MESSAGES)
        self._rejected = AppendTable(
            self.spark, f"{table}_quarantine", QUARANTINE_SCHEMA
        )
        self._released = AppendTable(self.spark, f"{table}_released", "row_id bigint")

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        quarantine_cols = [
            F.when(F.col("reason").isNotNull(), F.col(name)).alias(name)
            for name in ("record_metadata", "trade_msg", "msg_timestamp")
        ]
        message = F.to_variant_object("message").alias("message")
        parsed_df = parse_messages(batch_df, self.vocabulary, self.strict)
        output_df = parsed_df.select(
            "row_id", message, *quarantine_cols, "reason", "missing_key"
        )
        append_or_quarantine(output_df, self.table, self._rejected, batch_id)

    def quarantined(self) -> DataFrame:
        """Return rejected raw rows not yet recovered by a replay, with their rejection reasons."""
        return self._rejected.read().join(self._released.read(), "row_id", "left_anti")

    def replay(self, vocabulary: Vocabulary) -> DataFrame:
        """Reparse the quarantined rows with another vocabulary, and store those that now pass.

        Returns each retried ``row_id`` with its ``message``, which is null if still rejected.
        Replay is idempotent: rerunning it, even after an interruption, never duplicates a message.
        """
        reparsed_df = materialize(
            parse_messages(
                self.quarantined().select("row_id", "trade_msg"), vocabulary
            ).select("row_id", F.to_variant_object("message").alias("message"))
        )
        recovered_df = reparsed_df.dropna(subset="message")
        if not recovered_df.isEmpty():
            existing_df = self.table.read().join(recovered_df, "row_id", "left_semi")
            self.table.append(recovered_df.join(existing_df, "row_id", "left_anti"))
            self._released.append(recovered_df.select("row_id"))
        return reparsed_df
