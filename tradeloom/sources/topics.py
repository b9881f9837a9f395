"""Message topics backed by Kafka or by files with the same schema."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators.ordering import row_index_in_partition
from tradeloom.sources import schemas
from tradeloom.sources.tables import AppendTable

_BATCH_RECORDS_PER_CORE = 200_000


@dataclass(frozen=True)
class FlushPolicy:
    """Count, time and size limits for pending records. The first one reached triggers a flush.

    An ingest job polls its source every ``max_seconds``. A Kafka source can defer a batch itself
    until the count or time limit is reached; set ``poll_seconds`` to poll it more often.
    """

    max_records: int = 10_000
    max_seconds: float = 10
    max_bytes: int = 20_000_000
    poll_seconds: float | None = None

    def __post_init__(self) -> None:
        if self.max_records < 1 or self.max_bytes < 1 or self.max_seconds < 0:
            raise ValueError(f"flush limits must be positive: {self}")

    def records_per_file(self, mean_record_bytes: float) -> int:
        """Return how many records of this size fit within ``max_records`` and ``max_bytes``."""
        return max(
            1, min(self.max_records, int(self.max_bytes / max(mean_record_bytes, 1)))
        )


DEFAULT_FLUSH = FlushPolicy()


class FileTopics:
    """Parquet-backed topics, for replays and for running without a broker."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(spark, path, schemas.TOPIC_RECORDS)

    def publish(self, envelopes_df: DataFrame) -> None:
        """Atomically append rows of ``topic``, ``record_key`` and ``record_value``.

        Each task writes one topic partition, continuing from that partition's last offset.
        """
        partition_id = F.spark_partition_id()
        start_offsets = F.from_json(
            F.lit(json.dumps(self._next_offsets())), "map<string, bigint>"
        )
        offset = (
            F.zeroifnull(start_offsets[partition_id.cast("string")])
            + row_index_in_partition()
        )
        self.table.append(
            envelopes_df.select(
                offset.alias("record_offset"),
                "topic",
                partition_id.alias("partition_id"),
                "record_key",
                "record_value",
                F.current_timestamp().alias("create_time"),
            )
        )

    def read(self) -> DataFrame:
        """Read all records published so far."""
        return self.table.read()

    def stream(self, topics: Sequence[str], **options: str) -> DataFrame:
        """Stream the given topics from the earliest record."""
        return self.table.stream(**options).where(F.col("topic").isin(*topics))

    def _next_offsets(self) -> dict[int, int]:
        if not self.table.folder.names():
            return {}
        return dict(
            self.read()
            .groupBy("partition_id")
            .agg(F.max("record_offset") + 1)
            .collect()
        )


class KafkaTopics:
    """Topics on a Kafka cluster. Spark's ``spark-sql-kafka-0-10`` connector must be installed."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def publish(self, envelopes_df: DataFrame) -> None:
        """Publish ``topic``, ``record_key``, ``record_value`` rows with at-least-once delivery."""
        to_kafka_columns(envelopes_df).write.format("kafka").options(
            **self.options
        ).save()

    def stream(
        self, topics: Sequence[str], flush: FlushPolicy = DEFAULT_FLUSH
    ) -> DataFrame:
        """Stream the given topics from the earliest retained offset.

        A micro-batch is triggered when the flush policy's count or time limit is reached. A backlog
        is consumed in batches of bounded size.
        """
        cores = self.spark.sparkContext.defaultParallelism
        default_options = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            # Lets several tasks read a hot topic partition in parallel.
            "minPartitions": str(cores),
            "minOffsetsPerTrigger": str(flush.max_records),
            "maxOffsetsPerTrigger": str(
                max(flush.max_records, cores * _BATCH_RECORDS_PER_CORE)
            ),
            "maxTriggerDelay": f"{int(flush.max_seconds * 1000)}ms",
        }
        reader = self.spark.readStream.format("kafka").options(
            **default_options | self.options
        )
        return from_kafka_columns(reader.load())


def to_kafka_columns(envelopes_df: DataFrame) -> DataFrame:
    """Map topic record columns to the schema expected by Spark's Kafka sink."""
    return envelopes_df.selectExpr(
        "topic", "record_key AS key", "record_value AS value"
    )


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the topic record schema."""
    return df.selectExpr(
        "`offset` AS record_offset",
        "topic",
        "`partition` AS partition_id",
        "key AS record_key",
        "value AS record_value",
        "`timestamp` AS create_time",
    )
