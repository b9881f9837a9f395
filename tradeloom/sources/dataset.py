"""Readers for a dataset: a directory of feed tables, each a ``<name>.parquet`` file or directory.

A running feed's output directory can also be read as a dataset, for the tables it contains.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradeloom.sources import schemas
from tradeloom.sources.file_streams import file_stream
from tradeloom.sources.folders import Folder

TABLE_SCHEMAS = {
    "topic_records": schemas.TOPIC_RECORDS,
    "trades_stream": schemas.RAW,
    "stored_messages": schemas.STORED_MESSAGES,
    "staged_files": schemas.UPLOADS,
    "task_runs": schemas.RUN_LOG,
    "send_requests": schemas.SEND_REQUESTS,
    "message_templates": schemas.TEMPLATES,
    "party_directory": schemas.PARTY_DIRECTORY,
    "burst_records": schemas.TOPIC_RECORDS,
    "schema_files": schemas.SCHEMA_FILES,
}

# The append-only subdirectories of a running feed, and the dataset tables that map to them.
FEED_TABLES = {
    "raw": schemas.RAW,
    "messages": schemas.MESSAGES,
    "runs": schemas.RUN_LOG,
}
_FEED_TABLE_ALIASES = {
    "trades_stream": "raw",
    "stored_messages": "messages",
    "task_runs": "runs",
}


def read_feed_table(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Read the committed rows of one of a feed's ``FEED_TABLES``."""
    return spark.read.schema(FEED_TABLES[name]).parquet(
        f"{feed_dir}/{name}", recursiveFileLookup=True
    )


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a directory with their declared schemas.

    Use ``spread`` for rows that are expensive to process, such as documents to parse. It
    repartitions a table only if its file splits occupy at most half the cores, so large tables
    are never shuffled.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str, *, spread: bool = False) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        df = self._open(name, self.spark.read.schema, f"{self.folder}/{name}.parquet")
        return self._spread(df, like=df) if spread else df

    def stream(self, name: str, *, spread: bool = False, **options: str) -> DataFrame:
        """Read the table as a stream: existing rows first, then newly appended rows."""
        # A glob pattern lets the path match either a single file or a directory.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        df = self._open(name, partial(file_stream, self.spark, **options), pattern)
        return self._spread(df, like=self.table(name)) if spread else df

    def documents(self) -> DataFrame:
        """Read the raw table, repartitioned for parsing if needed."""
        return self.table("trades_stream", spread=True)

    def document_stream(self) -> DataFrame:
        """Read the raw table as a stream, repartitioned for parsing if needed."""
        return self.stream("trades_stream", spread=True)

    def _open(self, name: str, reader_factory: Callable, path: str) -> DataFrame:
        folder = Folder(self.spark, self.folder)
        subdir = _FEED_TABLE_ALIASES.get(name)
        if (
            subdir is None
            or folder.holds(f"{name}.parquet")
            or not folder.holds(subdir)
        ):
            return reader_factory(TABLE_SCHEMAS[name]).parquet(path)
        df = reader_factory(FEED_TABLES[subdir]).parquet(
            folder / subdir, recursiveFileLookup=True
        )
        if subdir == "messages":
            return df.selectExpr("row_id AS stored_id", "to_json(message) AS message")
        return df

    def _spread(self, df: DataFrame, like: DataFrame) -> DataFrame:
        num_cores = self.spark.sparkContext.defaultParallelism
        if 2 * like.rdd.getNumPartitions() > num_cores:
            return df
        return df.repartition(num_cores, df.columns[0])
