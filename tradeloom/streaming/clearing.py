"""Match bookings to their clearing decisions in a stream of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    millis_between,
    time_bucket,
)
from tradeloom.operators.ordering import with_next
from tradeloom.operators.reports import STATUS_FIELDS, reports
from tradeloom.sources.tables import DEFAULT_BUCKETS, KeyedTable
from tradeloom.sources.workspace import materialize
from tradeloom.streaming.job import StreamJob
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary

EVENT_FIELDS = ("trade_id", "created_at", *STATUS_FIELDS)
MATCH_SCHEMA = "row_id bigint, trade_id string, decision_row_id bigint, clearing_status string, wait_ms bigint"


def extract_clearing_events(reports_df: DataFrame) -> DataFrame:
    """Extract booking and decision events from reports, distinguished by ``is_decision``."""
    valid_df = reports_df.dropna(subset=["trade_id", "created_at"])
    return valid_df.where(F.col("event_name").isin("Booked", "Decided")).select(
        "row_id",
        "trade_id",
        "created_at",
        (F.col("event_name") == "Decided").alias("is_decision"),
        "clearing_status",
    )


def match_bookings(events_df: DataFrame, within_seconds: int = HOUR) -> DataFrame:
    """Match each booking to its trade's next decision within the time limit, or nulls if none."""
    decision = F.when(
        F.col("is_decision"), F.struct("row_id", "created_at", "clearing_status")
    )
    order_by = ["created_at", "is_decision", "row_id"]
    timestamps = (F.col("created_at"), F.col("decision.created_at"))
    matched_decision = F.when(
        micros_between(*timestamps) <= within_seconds * MICROS_PER_SECOND,
        F.col("decision"),
    )
    return (
        with_next(events_df, ["trade_id"], order_by, "decision", decision)
        .where(~F.col("is_decision"))
        .withColumn("decision", matched_decision)
        .select(
            "row_id",
            "trade_id",
            F.col("decision.row_id").alias("decision_row_id"),
            "decision.clearing_status",
            millis_between(*timestamps).alias("wait_ms"),
        )
    )


class ClearingMatch(StreamJob):
    """Maintains one row per booking, even when bookings and decisions arrive out of order.

    A stream-stream join would need a watermark, and would pair all of a trade's bookings with all
    its decisions. Instead, events are persisted and each batch recomputes matches only for bookings
    of the same trades that are close in time to its events.
    """

    name = "clearing_match"

    def __init__(
        self,
        raw: DataFrame,
        table: str,
        progress: str,
        within_seconds: int = HOUR,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
        buckets: int = DEFAULT_BUCKETS,
    ):
        events_df = extract_clearing_events(reports(raw, EVENT_FIELDS, vocabulary))
        period = time_bucket(F.col("created_at"), within_seconds)
        super().__init__(events_df.withColumn("period", period), progress)
        self.within_seconds = within_seconds
        self.table = KeyedTable(
            self.spark, table, MATCH_SCHEMA, ["row_id"], buckets=buckets
        )
        schema = self.source.schema.toDDL()
        keys = ["trade_id", "is_decision", "period", "row_id"]
        self._events = KeyedTable(
            self.spark,
            f"{progress}/events",
            schema,
            keys,
            bucket_by=["period"],
            buckets=buckets,
        )

    def write_batch(self, df: DataFrame, batch_name: str) -> None:
        new_events_df = materialize(df)
        self._events.upsert(new_events_df, batch_name)
        # A booking's decision falls in the same or the next period, so an event can only affect
        # bookings in its own or the previous period. Their decisions span three periods.
        lookup_keys = F.expr(
            "stack(5, false, period - 1, false, period,"
            " true, period - 1, true, period, true, period + 1) AS (is_decision, period)"
        )
        affected_df = self._events.read(
            like=new_events_df.select("trade_id", lookup_keys)
        )
        self.table.upsert(match_bookings(affected_df, self.within_seconds), batch_name)
