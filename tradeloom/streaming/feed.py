"""End-to-end pipeline: topic records to raw table, parsed messages, trade columns and XML files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeloom.operators.envelopes import TRADES_TOPIC, filter_by_topic
from tradeloom.operators.export import export_trades, get_export_folder
from tradeloom.operators.messages import TRADE_COLUMNS
from tradeloom.sources.dataset import FEED_TABLES, read_feed_table
from tradeloom.sources.raw_tables import RawTable
from tradeloom.sources.schemas import RECORD_POSITION_KEY
from tradeloom.sources.topics import DEFAULT_FLUSH, FlushPolicy
from tradeloom.sources.xml_files import XmlFolder
from tradeloom.streaming.derived import DerivedTable, read_derived
from tradeloom.streaming.ingest import TopicIngest, TopicRouter
from tradeloom.streaming.job import RunLog, StreamJob
from tradeloom.streaming.parse import IncrementalParse
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary

TRADES_FOLDER = "trades"


def register_feed(spark: SparkSession, folder: str, prefix: str = "feed") -> None:
    """Register the temp views ``feed_raw``, ``feed_messages``, ``feed_trades`` and ``feed_runs``.

    The views read the feed's files in place, as committed at call time. Call again to refresh them.
    """
    for name in FEED_TABLES:
        read_feed_table(spark, folder, name).createOrReplaceTempView(f"{prefix}_{name}")
    trades_df = read_derived(spark, f"{folder}/{TRADES_FOLDER}")
    trades_df.createOrReplaceTempView(f"{prefix}_{TRADES_FOLDER}")


def _build_downstream_jobs(
    raw_table: RawTable, folder: str, topic: str, vocabulary: Vocabulary, strict: bool
) -> tuple[IncrementalParse, DerivedTable]:
    log = RunLog(raw_table.spark, f"{folder}/runs", feed=topic)
    paths = f"{folder}/messages", f"{folder}/progress/messages"
    parse_job = IncrementalParse(
        raw_table.stream(), *paths, vocabulary, strict, run_log=log
    )
    return parse_job, DerivedTable(
        parse_job.table.stream(), f"{folder}/{TRADES_FOLDER}", run_log=log
    )


class _JobPipeline:
    """A chain of streaming jobs, each with its own checkpoint, linked by their output tables."""

    layers: Sequence[StreamJob]

    def start(self) -> list[StreamingQuery]:
        """Start every layer on its own trigger interval."""
        return [layer.start() for layer in self.layers]

    def drain(self) -> Self:
        """Process all available data through every layer, in order."""
        for layer in self.layers:
            layer.drain()
        return self

    def stop(self) -> None:
        """Stop every layer."""
        for layer in self.layers:
            layer.stop()


class Feed(_JobPipeline):
    """A single-topic pipeline stored under ``folder``. ``options`` are passed to ``Ingest``."""

    def __init__(
        self,
        records: DataFrame,
        folder: str,
        topic: str = TRADES_TOPIC,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
        flush: FlushPolicy = DEFAULT_FLUSH,
        strict: bool = False,
        **options: bool,
    ):
        paths = f"{folder}/raw", f"{folder}/progress/raw"
        self.ingest = TopicIngest(records, *paths, topic, flush, **options)
        self.parse, self.derived = _build_downstream_jobs(
            self.ingest.table, folder, topic, vocabulary, strict
        )
        self.run_log = self.parse.run_log
        self.layers = (self.ingest, self.parse, self.derived)

    def export(self, location: str) -> XmlFolder:
        """Export a snapshot of the trade table, overwriting the previous export at ``location``."""
        export_trades(self.derived.table.read(), location)
        return get_export_folder(self.derived.spark, location)

    def layer_counts(self, source_df: DataFrame) -> DataFrame:
        """Return the ``row_count`` of each ``layer``, given a batch read of the topic's records.

        Once drained, records = bad_envelopes + raw, raw = bad_documents + messages, and
        derived = messages.
        """
        delivered_df = filter_by_topic(source_df, self.ingest.topic)
        layer_dfs = {
            "delivered": delivered_df,
            "records": delivered_df.select(*RECORD_POSITION_KEY).distinct(),
            "bad_envelopes": self.ingest.table.quarantine.read(),
            "raw": self.ingest.table.read(),
            "bad_documents": self.parse.quarantined(),
            "messages": self.parse.table.read(),
            "derived": self.derived.table.read(),
        }
        count_dfs = [
            df.agg(F.lit(name).alias("layer"), F.count("*").alias("row_count"))
            for name, df in layer_dfs.items()
        ]
        return reduce(DataFrame.union, count_dfs)


class RoutedFeed(_JobPipeline):
    """A multi-topic pipeline with one shared ingest job. ``options`` are passed to ``Ingest``.

    ``topic_tables`` maps each topic to a subfolder with the same layout as a ``Feed`` folder.
    The ingest job checkpoints to ``ingest_checkpoint``, which defaults to a path under ``folder``.
    """

    def __init__(
        self,
        records: DataFrame,
        folder: str,
        topic_tables: Mapping[str, str],
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
        flush: FlushPolicy = DEFAULT_FLUSH,
        strict: bool = False,
        ingest_checkpoint: str | None = None,
        **options: bool,
    ):
        self.table_names = dict(topic_tables)
        raw_tables = {topic: f"{table}/raw" for topic, table in topic_tables.items()}
        checkpoint_path = ingest_checkpoint or f"{folder}/ingest_progress"
        self.ingest = TopicRouter(
            records, raw_tables, folder, checkpoint_path, flush, **options
        )
        self.layers, self.derived = [self.ingest], {}
        for topic, raw_table in self.ingest.tables.items():
            jobs = _build_downstream_jobs(
                raw_table, f"{folder}/{topic_tables[topic]}", topic, vocabulary, strict
            )
            self.layers += jobs
            self.derived[topic] = jobs[-1]

    def records(self) -> DataFrame:
        """Return each ingested record's ``target_table``, metadata, ``extras`` and any ``trade``."""

        def read_topic_records(topic: str) -> DataFrame:
            trades_df = self.derived[topic].table.read()
            trades_df = trades_df.select(
                "row_id", F.struct(*TRADE_COLUMNS).alias("trade")
            )
            target_table = F.lit(self.table_names[topic]).alias("target_table")
            joined_df = (
                self.ingest.tables[topic]
                .read_with_extras()
                .join(trades_df, "row_id", "left")
            )
            return joined_df.select(
                target_table, "record_metadata.*", "extras", "trade"
            )

        return reduce(DataFrame.union, map(read_topic_records, self.table_names))
