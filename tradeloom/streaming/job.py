"""Shared infrastructure for streaming jobs: checkpointing, trigger modes and the run log."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Mapping
from concurrent.futures import Future
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeloom.functions.times import MICROS_PER_SECOND, MINUTE
from tradeloom.operators.runs import FAILED, SUCCEEDED
from tradeloom.session import tuned
from tradeloom.sources import schemas
from tradeloom.sources.tables import AppendTable, KeyedTable


def get_state_partition_settings(
    spark: SparkSession, num_partitions: int | None = None
) -> dict[str, str]:
    """Return the Spark config for a job's state partition count, which is fixed by its first run.

    Each partition writes files in every batch, so local mode defaults to one partition per core.
    A cluster may scale up, so there the default is at least the session's shuffle partition count.
    """
    conf_key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    min_partitions = (
        1 if sc.master.startswith("local") else int(spark.conf.get(conf_key))
    )
    return {conf_key: str(num_partitions or max(min_partitions, sc.defaultParallelism))}


class RunLog:
    """An audit table with one row per micro-batch run by a feed's jobs."""

    def __init__(self, spark: SparkSession, path: str, feed: str = "default"):
        self.table = AppendTable(spark, path, schemas.RUN_LOG)
        self.feed = feed

    def add(
        self,
        task_name: str,
        start_time: float,
        input_rows: int | None,
        error: str | None,
    ) -> None:
        """Log a run that began at ``start_time`` (epoch seconds) and has just ended."""
        run_cols = {
            "feed": F.lit(self.feed),
            "task_name": F.lit(task_name),
            "scheduled_time": F.timestamp_micros(
                F.lit(int(start_time * MICROS_PER_SECOND))
            ),
            "run_state": F.lit(SUCCEEDED if error is None else FAILED),
            "input_rows": F.lit(input_rows).cast("long"),
            "duration_ms": F.lit(int((time.time() - start_time) * 1000)).cast("long"),
            "error_text": F.lit(error).cast("string"),
        }
        run_df = self.table.spark.range(1, numPartitions=1).withColumns(run_cols)
        run_id = F.xxhash64("feed", "task_name", "scheduled_time").alias("run_id")
        self.table.append(run_df.select(run_id, *run_cols))

    def read(self) -> DataFrame:
        """Return all logged runs."""
        return self.table.read()


class StreamJob(ABC):
    """Writes a stream to tables in micro-batches, resuming from the checkpoint in ``progress``.

    No batch runs without new input, so an idle job leaves its tables untouched.
    """

    name: str
    table: AppendTable | KeyedTable
    output_mode = "append"
    # Subfolder of ``progress`` for Spark's checkpoint, which tracks the source offsets.
    source_folder = "stream"
    # Spark config for the job's batches. A table and its quarantine are written concurrently.
    settings: Mapping[str, str] = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

    def __init__(
        self,
        source: DataFrame,
        progress: str,
        interval_seconds: float = MINUTE,
        run_log: RunLog | None = None,
    ):
        self.spark = source.sparkSession
        self.source = source
        self.progress = progress
        self.interval_seconds = interval_seconds
        self.run_log = run_log
        self._query: StreamingQuery | None = None

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write one micro-batch. After a crash, the last batch is retried with the same ID."""

    def start(self, interval_seconds: float | None = None) -> StreamingQuery:
        """Process the backlog, then keep running on a trigger interval, by default the job's own."""
        if interval_seconds is not None:
            self.interval_seconds = interval_seconds
        interval = f"{int(self.interval_seconds * 1000)} milliseconds"
        with tuned(self.spark, self.settings):
            self._query = self._launch(processingTime=interval)
        return self._query

    def drain(self) -> Self:
        """Process the backlog with ``availableNow``, blocking until the tables are up to date."""
        was_running = self._query is not None and self._query.isActive
        self.stop()
        with tuned(self.spark, self.settings):
            self._launch(availableNow=True).awaitTermination()
        if was_running:
            self.start()
        return self

    def stop_when_idle(self) -> Self:
        """Wait until a running job's trigger finds no new data, then stop the job."""
        try:
            if self._query is not None:
                self._query.processAllAvailable()
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop the job if it is running. An interrupted batch is retried on the next run."""
        if self._query is not None:
            self._query.stop()
            self._query = None

    def _launch(self, **trigger: str | bool) -> StreamingQuery:
        # Batch numbers reset when the checkpoint is lost, so the batch ID also includes the query
        # ID, which has the same lifetime as the checkpoint.
        query_id: Future[str] = Future()
        query = (
            self.source.writeStream.queryName(f"{self.name} ({self.progress})")
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.progress}/{self.source_folder}")
            .foreachBatch(
                lambda df, epoch: self._run_batch(
                    df, f"{query_id.result()}-{epoch:09d}"
                )
            )
            .trigger(**trigger)
            .start()
        )
        query_id.set_result(query.id)
        return query

    def _run_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        if self.run_log is None:
            self.write_batch(batch_df, batch_id)
            return
        start_time = time.time()
        observation = Observation()
        try:
            self.write_batch(
                batch_df.observe(observation, F.count("*").alias("rows")), batch_id
            )
        except Exception as error:
            self.run_log.add(self.name, start_time, None, str(error))
            raise
        self.run_log.add(self.name, start_time, observation.get.get("rows", 0), None)


class AppendJob(StreamJob):
    """Appends a stream to a table with exactly-once semantics."""

    name = "append"

    def __init__(
        self,
        source: DataFrame,
        table: str,
        progress: str,
        interval_seconds: float = MINUTE,
        run_log: RunLog | None = None,
    ):
        super().__init__(source, progress, interval_seconds, run_log)
        self.table = AppendTable(self.spark, table, source.schema.toDDL())

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.append(batch_df, batch_id)
