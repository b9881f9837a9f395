"""Jobs that publish messages to a topic and ingest them into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.text import byte_count
from tradeloom.operators import envelopes, publishing
from tradeloom.operators.envelopes import filter_by_topic
from tradeloom.sources.dataset import Dataset
from tradeloom.sources.tables import replace_table
from tradeloom.sources.topics import FileTopics, FlushPolicy
from tradeloom.sources.workspace import new_temp_path
from tradeloom.streaming import backfill
from tradeloom.streaming.ingest import BatchedIngest, TopicIngest, TopicRouter

TOPIC_TABLES = {"trades_stream": "trades_stream", "trades_replay": "trades_history"}
# 2025-01-01: envelopes with an earlier timestamp are treated as historical.
HISTORY_END_EPOCH_SECONDS = 1735689600
# 2025-04-03: timestamp for replayed payloads that have none, fixed to keep replays deterministic.
REPLAY_EPOCH_SECONDS = 1743638400
# A streaming job that stops when idle should poll for new records frequently.
LOW_LATENCY_FLUSH_POLICY = FlushPolicy(max_seconds=0.1)


def _prepare_ingest_args(
    spark: SparkSession, data_dir: str, source_table: str = "topic_records"
) -> tuple[DataFrame, str, str]:
    work_dir = new_temp_path(spark, "ingest")
    return (
        Dataset(spark, data_dir).stream(source_table),
        f"{work_dir}/raw",
        f"{work_dir}/progress",
    )


def _read_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("topic_records", spread=True)


def _decode_records(records_df: DataFrame) -> DataFrame:
    valid_df = envelopes.parse_envelopes(records_df).where(F.col("reason").isNull())
    return valid_df.select(*envelopes.raw_columns())


def flatten_record_metadata(raw_df: DataFrame) -> DataFrame:
    """Flatten the record metadata of a single-topic raw table into top-level columns."""
    return raw_df.select("record_metadata.*", "trade_msg", "msg_timestamp").drop(
        "topic"
    )


def topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trade topic into a raw table with exactly-once semantics, and return the table."""
    return flatten_record_metadata(
        TopicIngest(*_prepare_ingest_args(spark, data_dir)).drain().table.read()
    )


def batched_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each partition in batches of 10,000 records, 20 MB or 10 seconds, and list them."""
    return BatchedIngest(*_prepare_ingest_args(spark, data_dir)).drain().flushes()


def burst_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batched ingestion on burst traffic to show which limit triggers each flush."""
    return (
        BatchedIngest(*_prepare_ingest_args(spark, data_dir, "burst_records"))
        .drain()
        .flushes()
    )


def ingest_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, adding a column for each extra envelope key, and list the added values."""
    job = TopicIngest(*_prepare_ingest_args(spark, data_dir), schematize=True)
    return job.drain().table.added_cells()


def topic_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each mapped topic to its own table, and summarize records by table and partition."""
    records_df, tables_path, checkpoint_path = _prepare_ingest_args(spark, data_dir)
    ingested_df = (
        TopicRouter(records_df, TOPIC_TABLES, tables_path, checkpoint_path)
        .drain()
        .read()
    )
    return ingested_df.groupBy("target_table", "record_metadata.partition_id").agg(
        F.count("*").alias("record_count"),
        F.min("record_metadata.record_offset").alias("first_offset"),
        F.max("record_metadata.record_offset").alias("last_offset"),
        F.sum(byte_count(F.col("trade_msg"))).alias("payload_bytes"),
    )


def backfill_then_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill historical records, stream live ones into the same table, and count both by day."""
    records_df, table_path, checkpoint_path = _prepare_ingest_args(spark, data_dir)
    live_job = backfill.backfill_and_go_live(
        records_df,
        records_df,
        table_path,
        checkpoint_path,
        flush=LOW_LATENCY_FLUSH_POLICY,
        history_ends=HISTORY_END_EPOCH_SECONDS,
    )
    return backfill.summarize_phases(
        live_job.stop_when_idle().table.read(), HISTORY_END_EPOCH_SECONDS
    )


def ingest_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reread the topic without a checkpoint, adding missing records to a copy of the raw table."""
    dataset = Dataset(spark, data_dir)
    job = TopicIngest(*_prepare_ingest_args(spark, data_dir))
    job.table.append(dataset.table("trades_stream"))
    return job.catch_up(dataset.table("topic_records"))


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode keys and envelopes on all topics, including redeliveries, without writing anything."""
    decoded_df = _decode_records(_read_topic_records(spark, data_dir))
    return decoded_df.select("record_metadata.*", "trade_msg", "msg_timestamp")


def record_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata that ingestion would attach to each topic record."""
    records_df = envelopes.drop_redeliveries(
        Dataset(spark, data_dir).table("topic_records")
    )
    return records_df.select(envelopes.record_metadata()).select("record_metadata.*")


def envelope_schematize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each topic's column names and types from its schemaless envelopes."""
    return envelopes.infer_envelope_schema(_read_topic_records(spark, data_dir))


def envelope_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and list trade records that cannot be ingested or lack a payload or timestamp."""
    invalid_df = envelopes.faulty_envelopes(
        filter_by_topic(_read_topic_records(spark, data_dir))
    )
    value_bytes = F.length("record_value").alias("value_bytes")
    quarantine_df = replace_table(invalid_df, new_temp_path(spark, "faulty-envelopes"))
    return quarantine_df.select(
        "partition_id", "record_offset", "reason", "lands", value_bytes
    )


def envelope_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw table to a topic, and return the decoded records."""
    topics = FileTopics(spark, new_temp_path(spark, "topics"))
    payloads_df = Dataset(spark, data_dir).documents()
    topics.publish(publishing.wrap_envelopes(payloads_df, clock=REPLAY_EPOCH_SECONDS))
    return _decode_records(topics.read()).select(
        "record_metadata.topic",
        "record_metadata.record_key",
        "trade_msg",
        "msg_timestamp",
    )


def _read_requests_and_templates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    templates_df = dataset.table("message_templates")
    return dataset.table("send_requests"), publishing.broadcast_templates_if_small(
        templates_df
    )


def backfill_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a historical message for each valid request, and return the decoded records."""
    requests_df, templates_df = _read_requests_and_templates(spark, data_dir)
    work_dir = new_temp_path(spark, "backfill")
    replace_table(
        publishing.get_invalid_requests(requests_df, templates_df),
        f"{work_dir}/set_aside",
    )
    topics = FileTopics(spark, f"{work_dir}/topics")
    topics.publish(
        publishing.build_backfill_envelopes(
            requests_df, templates_df, publishing.Backfill()
        )
    )
    return _decode_records(topics.read()).select(
        F.col("msg_timestamp").cast("long"), "record_metadata.topic", "trade_msg"
    )


def backfill_until_caught_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a backfill until caught up, switch to live messages, and ingest both into one table.

    Messages are 5 seconds apart. The cutover is fixed at the start time plus 3 seconds per message.
    """
    requests_df, templates_df = _read_requests_and_templates(spark, data_dir)
    cutover_time = (
        publishing.Backfill.start
        + 3 * publishing.get_valid_requests(requests_df, templates_df).count()
    )
    config = publishing.Backfill(step=5, live_from=cutover_time)
    work_dir = new_temp_path(spark, "backfill")
    replace_table(
        publishing.get_invalid_requests(requests_df, templates_df),
        f"{work_dir}/set_aside",
    )
    topics = FileTopics(spark, f"{work_dir}/topics")
    backfill.publish_backfill_then_live(requests_df, templates_df, topics, config)

    job = TopicIngest(
        topics.stream([config.topic]), f"{work_dir}/raw", f"{work_dir}/progress"
    )
    timestamp = F.col("msg_timestamp")
    phase = F.when(timestamp < cutover_time, "history").otherwise("live").alias("phase")
    return job.drain().table.read().select(timestamp.cast("long"), phase, "trade_msg")


def template_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the document that each valid request would send."""
    requests_df, templates_df = _read_requests_and_templates(spark, data_dir)
    return publishing.render_requests(
        requests_df.dropna(subset="trade_number"), templates_df
    )


def backfill_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp that a backfill would assign to each valid request."""
    valid_df = publishing.get_valid_requests(
        *_read_requests_and_templates(spark, data_dir)
    )
    return publishing.assign_request_timestamps(valid_df, publishing.Backfill()).drop(
        "is_live"
    )
