"""Incremental sessionization of streaming reports by portfolio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    time_bucket,
    subtract_seconds,
)
from tradeloom.operators.reports import reports
from tradeloom.sources.tables import DEFAULT_BUCKETS, KeyedTable
from tradeloom.sources.workspace import materialize
from tradeloom.streaming.job import StreamJob
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary

SESSION_KEY = ["party1", "session_start"]
SESSION_SCHEMA = (
    "party1 string, session_start timestamp, session_end timestamp,"
    " report_count bigint, booked_count bigint"
)


def _merged(spans_df: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans_df.withColumn("group", group_key)
        .groupBy("party1", "group")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("report_count").alias("report_count"),
            F.sum("booked_count").alias("booked_count"),
        )
        .drop("group")
    )


def aggregate_activity_spans(reports_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each portfolio's reports into time buckets of ``gap_seconds``.

    A bucket never contains a session boundary, and yields at most one row per portfolio
    regardless of report volume.
    """
    events_df = reports_df.dropna(subset=["party1", "created_at"]).selectExpr(
        "party1",
        "created_at AS session_start",
        "created_at AS session_end",
        "1L AS report_count",
        "IF(event_name = 'Booked', 1L, 0L) AS booked_count",
    )
    return _merged(events_df, time_bucket(F.col("session_start"), gap_seconds))


def merge_spans(spans_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each portfolio's spans or sessions that are at most ``gap_seconds`` apart."""
    window = Window.partitionBy("party1").orderBy("session_start", "session_end")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_break = (
        micros_between(max_prior_end, F.col("session_start"))
        > gap_seconds * MICROS_PER_SECOND
    )
    return _merged(
        spans_df.withColumn("is_break", is_break), F.count_if("is_break").over(window)
    )


class PortfolioSessions(StreamJob):
    """Maintains a table of sessions: runs of a portfolio's reports at most ``gap_seconds`` apart.

    Spark's session windows either drop late reports or rewrite every session in each batch. This
    job merges each batch into its portfolios' nearby stored sessions and writes only the changes.
    """

    name = "portfolio_sessions"

    def __init__(
        self,
        raw: DataFrame,
        table: str,
        progress: str,
        gap_seconds: int = 30 * MINUTE,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(
            reports(raw, ["party1", "created_at", "event_name"], vocabulary), progress
        )
        self.gap_seconds = gap_seconds
        self.table = KeyedTable(
            self.spark,
            table,
            SESSION_SCHEMA,
            SESSION_KEY,
            bucket_by=["party1"],
            buckets=buckets,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        spans_df = aggregate_activity_spans(batch_df, self.gap_seconds)
        if self.table.is_new():
            self.table.upsert(merge_spans(spans_df, self.gap_seconds), batch_id)
            return
        spans_df = materialize(spans_df)
        existing_df = materialize(self._sessions_near(spans_df))
        merged_df = materialize(
            merge_spans(existing_df.unionByName(spans_df), self.gap_seconds)
        )
        deletes_df = existing_df.select(*SESSION_KEY).join(
            merged_df, SESSION_KEY, "left_anti"
        )
        changes_df = merged_df.subtract(existing_df).unionByName(
            deletes_df, allowMissingColumns=True
        )
        self.table.upsert(changes_df, batch_id, delete_if=F.col("session_end").isNull())

    def _sessions_near(self, spans_df: DataFrame) -> DataFrame:
        """Return stored sessions within one gap of each portfolio's time range in ``spans_df``."""
        bounds_df = spans_df.groupBy("party1").agg(
            subtract_seconds(F.min("session_start"), self.gap_seconds).alias(
                "earliest"
            ),
            subtract_seconds(F.max("session_end"), -self.gap_seconds).alias("latest"),
        )
        existing_df = self.table.read(like=bounds_df).join(bounds_df, "party1")
        overlapping_df = existing_df.where(
            "session_end >= earliest AND session_start <= latest"
        )
        return overlapping_df.drop("earliest", "latest")
