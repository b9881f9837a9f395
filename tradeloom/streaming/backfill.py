"""Backfill the raw table without throttling, then switch to live ingestion."""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.times import sent_time
from tradeloom.operators import publishing
from tradeloom.operators.envelopes import TIME_KEY, TRADES_TOPIC
from tradeloom.operators.raw_table import sent_day
from tradeloom.sources.topics import DEFAULT_FLUSH, FileTopics, FlushPolicy, KafkaTopics
from tradeloom.sources.workspace import drop_working_table, stored, stored_with_count
from tradeloom.streaming.ingest import TopicIngest


class BackfillIngest(TopicIngest):
    """Ingests a historical source, sharing the live job's table and ingested offsets.

    If ``ends`` is set, only records with an earlier timestamp are ingested.
    """

    name = "history_ingest"
    source_folder = "history"
    ends: float | None = None

    def write_batch(self, df: DataFrame, batch_name: str) -> None:
        if self.ends is not None:
            # Ingestion scans a batch several times; materialize so this filter parses it only once.
            df = stored(filter_records_before(df, self.ends))
        super().write_batch(df, batch_name)
        drop_working_table(df)


def publish_backfill_then_live(
    requests_df: DataFrame,
    templates_df: DataFrame,
    topics: FileTopics | KafkaTopics,
    config: publishing.Backfill,
) -> None:
    """Publish the backfill unthrottled up to the current time, then publish the rest live.

    By default, each live message is published when the wall clock reaches its timestamp. Setting
    ``config.live_from`` uses a simulated clock that advances without waiting.
    """
    use_wall_clock = config.live_from is None
    config = replace(config, live_from=time.time()) if use_wall_clock else config
    timestamped_df = publishing.assign_request_timestamps(
        publishing.get_valid_requests(requests_df, templates_df), config
    )

    def publish(df: DataFrame) -> None:
        rendered_df = publishing.render_requests(df, templates_df)
        topics.publish(publishing.wrap_envelopes(rendered_df, config.topic))

    publish(timestamped_df.where("NOT is_live"))
    timestamp = F.col("msg_timestamp")
    live_df, max_timestamp = stored_with_count(
        timestamped_df.where("is_live"), F.max(timestamp)
    )
    published_until = config.live_from
    while max_timestamp is not None and published_until < max_timestamp:
        if use_wall_clock:
            time.sleep(config.step - (time.time() - config.live_from) % config.step)
        now = time.time() if use_wall_clock else max_timestamp
        publish(live_df.where((timestamp > published_until) & (timestamp <= now)))
        published_until = now


def filter_records_before(records_df: DataFrame, epoch_seconds: float) -> DataFrame:
    """Return records whose envelope timestamp is numeric and earlier than ``epoch_seconds``."""
    # Extract only the timestamp, skipping the payload. The ingest job validates the envelope.
    timestamp = F.from_json(F.col("record_value").cast("string"), f"{TIME_KEY} double")[
        TIME_KEY
    ]
    return records_df.where(timestamp < epoch_seconds)


def backfill_and_go_live(
    history_df: DataFrame,
    live_df: DataFrame,
    table_path: str,
    progress_path: str,
    topic: str = TRADES_TOPIC,
    flush: FlushPolicy = DEFAULT_FLUSH,
    history_ends: float | None = None,
) -> TopicIngest:
    """Drain ``history_df`` unthrottled, then start and return the ingest job for ``live_df``.

    The streams may overlap: offsets ingested by the backfill are not ingested again. If
    ``history_ends`` is set, only records with an earlier timestamp are backfilled.
    """
    backfill_job = BackfillIngest(history_df, table_path, progress_path, topic, flush)
    backfill_job.ends = history_ends
    backfill_job.drain()
    live_job = TopicIngest(live_df, table_path, progress_path, topic, flush)
    live_job.start()
    return live_job


def summarize_phases(raw_df: DataFrame, history_ends: float) -> DataFrame:
    """Return the record count and send time range per phase (``history`` or ``live``) and day."""
    phase = F.when(F.col("msg_timestamp") < history_ends, "history").otherwise("live")
    sent_at = sent_time(F.col("msg_timestamp"))
    return raw_df.groupBy(phase.alias("phase"), sent_day()).agg(
        F.count("*").alias("record_count"),
        F.min(sent_at).alias("first_sent"),
        F.max(sent_at).alias("last_sent"),
    )
