"""Streaming traffic metrics for the raw table.

Neither job uses a watermark, because backfilled data must be counted even when years old. State is
one small row per window regardless of input volume, and each batch writes only changed windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.text import byte_count
from tradeloom.functions.times import MINUTE, period_start, sent_time
from tradeloom.functions.xml_readers import TAG, read_xml
from tradeloom.sources.tables import KeyedTable
from tradeloom.streaming.job import StreamJob, get_state_partition_settings
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# Alert on at least ALERT_MIN_ROWS bad rows and a reject rate above 1 / ALERT_RATE_DENOMINATOR.
ALERT_MIN_ROWS = 2
ALERT_RATE_DENOMINATOR = 20


class _WindowedAggregateJob(StreamJob):
    """Upserts a streaming aggregate into a table keyed by ``window_start``."""

    output_mode = "update"

    def __init__(self, windows: DataFrame, table: str, progress: str):
        super().__init__(windows, progress)
        self.table = KeyedTable(
            self.spark, table, windows.schema.toDDL(), ["window_start"]
        )
        self.settings = get_state_partition_settings(self.spark)

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.upsert(batch_df, batch_id)


class MinuteCounts(_WindowedAggregateJob):
    """Counts rows and payload bytes per minute of envelope time. Null timestamps form one group."""

    name = "minute_counts"

    def __init__(self, raw: DataFrame, table: str, progress: str):
        minute = period_start(sent_time(F.col("msg_timestamp")), MINUTE)
        payload_bytes = byte_count(F.col("trade_msg"))
        windows = raw.groupBy(minute.alias("window_start")).agg(
            F.count("*").alias("row_count"),
            F.sum(payload_bytes).alias("payload_bytes"),
            F.max(payload_bytes).alias("max_bytes"),
        )
        super().__init__(windows, table, progress)


class RejectRate(_WindowedAggregateJob):
    """Tracks the non-report payload rate in 1-hour arrival windows sliding every 15 minutes."""

    name = "reject_rate"

    def __init__(
        self,
        raw: DataFrame,
        table: str,
        progress: str,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    ):
        is_bad = ~read_xml(TAG)("trade_msg").eqNullSafe(vocabulary.root_tag)
        counts_df = (
            raw.select("record_metadata.create_time", is_bad.alias("is_bad"))
            .groupBy(F.window("create_time", "1 hour", "15 minutes"))
            .agg(
                F.count("*").alias("row_count"), F.count_if("is_bad").alias("bad_count")
            )
        )
        row_count = F.col("row_count")
        bad_count = F.col("bad_count")
        windows = counts_df.select(
            F.col("window.start").alias("window_start"),
            row_count,
            bad_count,
            (bad_count / row_count).alias("bad_share"),
            (
                (bad_count >= ALERT_MIN_ROWS)
                & (bad_count * ALERT_RATE_DENOMINATOR > row_count)
            ).alias("alert"),
        )
        super().__init__(windows, table, progress)
