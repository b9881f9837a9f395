"""Exactly-once ingestion of topic records into raw tables."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeloom.operators import positions
from tradeloom.operators.envelopes import (
    PAYLOAD_KEY,
    TIME_KEY,
    TRADES_TOPIC,
    members,
    filter_by_topic,
    parse_envelopes,
    raw_columns,
)
from tradeloom.operators.flushes import assign_flushes
from tradeloom.operators.ordering import with_running_sum
from tradeloom.sources.raw_tables import RawTable, column_name
from tradeloom.sources.tables import KeyedTable, append_to_tables
from tradeloom.sources.topics import DEFAULT_FLUSH, FlushPolicy
from tradeloom.sources.workspace import materialize
from tradeloom.streaming.job import StreamJob

# Records sampled per batch to estimate the mean record size, which is used to size output files.
_SIZE_SAMPLE_RECORDS = 1000


class Ingest(StreamJob):
    """Appends each topic's envelopes to its raw table, and quarantines those that fail to parse.

    ``paths`` maps topics to tables. Each batch is read once for all topics and split on write.

    Redelivered records are deduplicated however late they arrive. Ingested offsets are stored with
    the checkpoint as bitmaps, one bit each, so no watermark is needed to bound that state. If the
    checkpoint is lost, ``recover`` rebuilds them from the tables before the topics are reread.

    The job triggers every ``flush.poll_seconds`` if set, otherwise every ``flush.max_seconds``, and
    sizes its files by the policy's other limits. ``schematize`` enables schema evolution: each
    extra envelope key becomes a column, starting with the first batch that contains it.
    """

    name = "ingest"

    def __init__(
        self,
        records: DataFrame,
        paths: Mapping[str, str],
        progress: str,
        flush: FlushPolicy = DEFAULT_FLUSH,
        *,
        schematize: bool = False,
        recover: bool = True,
    ):
        if len(set(paths.values())) < len(paths):
            raise ValueError(
                "each topic needs a table of its own, or row ids would collide"
            )
        interval_seconds = flush.poll_seconds or flush.max_seconds
        super().__init__(
            records.where(F.col("topic").isin(*paths)), progress, interval_seconds
        )
        self.flush = flush
        self.schematize = schematize
        self.recover = recover
        self.settings = {
            "spark.sql.maxConcurrentOutputFileWriters": str(2 * len(paths))
        }
        self.tables = {
            topic: RawTable(self.spark, path) for topic, path in paths.items()
        }
        self.landed = KeyedTable(
            self.spark,
            f"{progress}/positions",
            positions.BITMAP_SCHEMA,
            positions.BITMAP_KEYS,
        )

    def _launch(self, **trigger: str | bool) -> StreamingQuery:
        if self.recover and self.landed.is_new():
            existing_tables = {
                topic: table
                for topic, table in self.tables.items()
                if not table.is_new()
            }
            if offset_dfs := [
                filter_by_topic(table.provenance(), topic)
                for topic, table in existing_tables.items()
            ]:
                self.landed.upsert(
                    positions.build_offset_bitmaps(reduce(DataFrame.union, offset_dfs))
                )
        return super()._launch(**trigger)

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        total_obs = Observation()
        distinct_obs = Observation()
        bitmaps_df = positions.build_offset_bitmaps(
            batch_df.observe(total_obs, F.count("*").alias("records"))
        )
        distinct_count = F.sum(F.bitmap_count("bitmap")).alias("records")
        merged_bitmaps_df = batch_bitmaps_df = materialize(
            bitmaps_df.observe(distinct_obs, distinct_count)
        )
        sizes = batch_df.select(F.zeroifnull(F.length("record_value"))).take(
            _SIZE_SAMPLE_RECORDS
        )
        mean_bytes = sum(size for (size,) in sizes) / max(len(sizes), 1)

        if total_obs.get.get("records", 0) != distinct_obs.get.get("records"):
            batch_df = positions.deduplicate_by_offset(batch_df)
        if not self.landed.is_new():
            stored_bitmaps_df = materialize(self.landed.read(like=batch_bitmaps_df))
            batch_df = positions.filter_not_in_bitmaps(batch_df, stored_bitmaps_df)
            merged_bitmaps_df = positions.union_bitmaps(
                stored_bitmaps_df, batch_bitmaps_df
            )
        self.land(batch_df, batch_id, self.flush.records_per_file(mean_bytes))
        # Commit offsets last, so a batch retried before this point still treats its records as new.
        self.landed.upsert(merged_bitmaps_df, batch_id)

    def land(
        self, records: DataFrame, batch_id: str, rows_per_file: int, *keep_cols: str
    ) -> None:
        """Write already deduplicated records, passing through any columns in ``keep_cols``."""
        parsed_df = parse_envelopes(records)
        landing_df = (
            self._widened(parsed_df, *keep_cols)
            if self.schematize
            else _build_landing_rows(parsed_df, *keep_cols)
        )
        targets = [
            target
            for table in self.tables.values()
            for target in (table.quarantine, table)
        ]
        topic_index = (
            F.array_position(F.lit(list(self.tables)), F.col("record_metadata.topic"))
            - 1
        )
        target_index = 2 * topic_index + F.col("reason").isNull().cast("int")
        append_to_tables(landing_df, targets, target_index, batch_id, rows_per_file)

    def _widened(self, parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Build landing rows with a column per extra envelope key, and evolve the table schemas."""
        extras = F.map_filter(
            members(F.col("envelope")), lambda key, _: ~key.isin(PAYLOAD_KEY, TIME_KEY)
        )
        landing_df = materialize(
            _build_landing_rows(
                parsed_df.withColumn("extras", extras), *keep_cols, "extras"
            )
        )
        keys = F.explode(F.map_keys("extras"))
        topic_keys = (
            landing_df.select("record_metadata.topic", keys).distinct().collect()
        )
        for topic, table in self.tables.items():
            table.add_keys(key for key_topic, key in topic_keys if key_topic == topic)
        extra_cols = {column_name(key): F.col("extras")[key] for _, key in topic_keys}
        return landing_df.withColumns(extra_cols).drop("extras")


def _build_landing_rows(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Select the columns of both the raw and quarantine tables from parsed records."""
    is_rejected = F.col("reason").isNotNull()
    quarantine_cols = [
        F.when(is_rejected, F.col(name)).alias(name)
        for name in ("record_key", "record_value")
    ]
    return parsed_df.select(*raw_columns(), *keep_cols, *quarantine_cols, "reason")


class TopicIngest(Ingest):
    """Ingests a single topic into one ``table``."""

    def __init__(
        self,
        records: DataFrame,
        table: str,
        progress: str,
        topic: str = TRADES_TOPIC,
        flush: FlushPolicy = DEFAULT_FLUSH,
        **options: bool,
    ):
        super().__init__(records, {topic: table}, progress, flush, **options)
        self.topic = topic
        self.table = self.tables[topic]

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Reread the topic without a checkpoint, ingesting only records missing from the tables.

        ``source_df`` is a batch read of the job's source. Returns, per partition, the count of
        those records by outcome, the resulting ``raw_rows`` and the expected ``next_offset``.
        """
        before_df = self.table.read()
        self.drain()
        return _build_catch_up_report(
            source_df, before_df, self.table.read(), self.topic
        )


def _build_catch_up_report(
    source_df: DataFrame, before_df: DataFrame, after_df: DataFrame, topic: str
) -> DataFrame:
    def tag_offsets(df: DataFrame, origin: str) -> DataFrame:
        return filter_by_topic(df, topic).select(
            "partition_id", "record_offset", F.lit(origin)
        )

    offset_counts_df = (
        tag_offsets(source_df, "reread")
        .union(tag_offsets(before_df.select("record_metadata.*"), "before"))
        .union(tag_offsets(after_df.select("record_metadata.*"), "after"))
        .toDF("partition_id", "record_offset", "origin")
        .groupBy("partition_id", "record_offset")
        .agg(
            *[
                F.count_if(F.col("origin") == n).alias(n)
                for n in ("reread", "before", "after")
            ]
        )
    )
    in_source, in_before, in_after = (
        F.col(name) > 0 for name in ("reread", "before", "after")
    )
    report_df = offset_counts_df.groupBy("partition_id").agg(
        F.count_if(in_source & in_before).alias("already_landed"),
        F.count_if(in_source & ~in_before & in_after).alias("appended"),
        F.count_if(in_source & ~in_after).alias("quarantined"),
        F.sum("after").alias("raw_rows"),
        (F.max(F.when(in_source, F.col("record_offset"))) + 1).alias("next_offset"),
    )
    return report_df.dropna(subset="next_offset")


class BatchedIngest(TopicIngest):
    """Ingests records using the exact flush boundaries computed by ``assign_flushes``.

    A flush is never split across files, but small flushes share a file. This requires a shuffle.
    """

    _FLUSH_COLUMNS = ("record_bytes bigint", "flush bigint", "closed_by string")

    def land(
        self, records: DataFrame, batch_id: str, rows_per_file: int, *keep_cols: str
    ) -> None:
        assigned_df = records.join(
            assign_flushes(records, self.flush), ["partition_id", "record_offset"]
        )
        repartitioned_df = assigned_df.repartition("partition_id", "flush")
        super().land(
            repartitioned_df,
            batch_id,
            0,
            *[column.split()[0] for column in self._FLUSH_COLUMNS],
        )

    def flushes(self) -> DataFrame:
        """Return one row per written flush, aggregated over the raw and quarantine tables."""
        flushes_df = (
            self.table.provenance(*self._FLUSH_COLUMNS)
            .groupBy("partition_id", F.col("flush").alias("first_offset"))
            .agg(
                F.max("record_offset").alias("last_offset"),
                F.count("*").alias("record_count"),
                F.sum("record_bytes").alias("batch_bytes"),
                F.max("closed_by").alias("closed_by"),
            )
        )
        numbered_df = with_running_sum(
            flushes_df, ["partition_id"], ["first_offset"], "before", F.lit(1)
        )
        batch_no = (F.col("before") + 1).cast("int").alias("batch_no")
        return numbered_df.select("partition_id", batch_no, *flushes_df.columns[1:])


class TopicRouter(Ingest):
    """Routes each topic of a stream to its table under ``folder``, as mapped by ``topic_tables``.

    When the set of topics changes, the stream is reread from the beginning to backfill any added
    topic. Previously ingested records are not duplicated.
    """

    def __init__(
        self,
        records: DataFrame,
        topic_tables: Mapping[str, str],
        folder: str,
        progress: str,
        flush: FlushPolicy = DEFAULT_FLUSH,
        **options: bool,
    ):
        paths = {topic: f"{folder}/{table}" for topic, table in topic_tables.items()}
        super().__init__(records, paths, progress, flush, **options)
        self.table_names = dict(topic_tables)
        self.source_folder += (
            "-" + hashlib.sha256(repr(sorted(topic_tables)).encode()).hexdigest()[:16]
        )

    def read(self) -> DataFrame:
        """Return the union of all raw tables, with each row tagged by its ``target_table``."""
        table_dfs = [
            table.read().withColumn("target_table", F.lit(self.table_names[topic]))
            for topic, table in self.tables.items()
        ]
        return reduce(DataFrame.union, table_dfs)
