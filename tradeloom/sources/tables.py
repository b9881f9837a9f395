"""Parquet tables with idempotent batch writes.

A batch is written to a hidden staging directory, then renamed into the table under its batch name.
Readers never see a partial batch, and a batch replayed after a crash is not committed again. Like
Spark's streaming checkpoints, this requires a file system with atomic directory renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators.joins import null_safe_semi_join
from tradeloom.operators.ordering import max_row_per_key
from tradeloom.session import tuned
from tradeloom.sources.file_streams import file_stream
from tradeloom.sources.folders import Folder

# Enough for a small keyed table. A large one should have about one bucket per gigabyte.
DEFAULT_BUCKETS = 16

_OPEN_FILES_PER_TASK = 8
_TASKS_PER_CORE = 4


def new_batch_name() -> str:
    """Generate a unique name for an ad hoc batch."""
    return uuid.uuid4().hex


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Create or replace a Parquet table and read it back. A failed write leaves it unchanged."""
    with Folder(df.sparkSession, path).replacement() as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitioned(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Like ``replace_table``, but partition a large, expensive input by a low-cardinality column.

    Each task keeps one file open per partition value, which avoids Spark's sort and spill before
    the write. The input is read in several splits per core to avoid straggler tasks.
    """
    spark = df.sparkSession
    min_partitions = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_FILES_PER_TASK),
        "spark.sql.files.minPartitionNum": str(min_partitions),
    }
    with tuned(spark, settings), Folder(spark, path).replacement() as staging_path:
        df.write.partitionBy(partition_column).parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path)


class AppendTable:
    """An append-only table that supports batch and streaming reads."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path).create()

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Append the rows, unless ``batch_name`` is already committed."""
        with self.folder.draft() as staging_dir:
            df.write.parquet(self.folder / staging_dir)
            self.commit(self.folder / staging_dir, batch_name or new_batch_name())

    def commit(self, staging_path: str, batch_name: str) -> None:
        """Move staged Parquet files into the table, unless ``batch_name`` is already committed."""
        if not self.folder.holds(batch_name):
            self.folder.adopt(staging_path, batch_name)

    def read(self, *extra_columns: str) -> DataFrame:
        """Read all committed rows, extending the schema with the DDL in ``extra_columns``."""
        reader = self.spark.read.schema(", ".join([self.schema, *extra_columns]))
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def stream(self, **options: str) -> DataFrame:
        """Stream the change feed: existing rows first, then each batch as it is committed."""
        reader = file_stream(self.spark, self.schema, **options)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)


def append_to_tables(
    df: DataFrame,
    tables: Sequence[AppendTable],
    table_index: Column,
    batch_name: str,
    max_records_per_file: int = 0,
) -> None:
    """Append each row to the table selected by the zero-based ``table_index``.

    ``df`` contains the columns of all tables and is written in a single pass, so the tables must
    share a file system. Each file holds at most ``max_records_per_file`` rows (0 means no limit).
    """
    writer = df.withColumn("table_no", table_index).write.partitionBy("table_no")
    staging_root = tables[-1].folder
    with staging_root.draft() as staging_dir:
        writer.option("maxRecordsPerFile", max_records_per_file).parquet(
            staging_root / staging_dir
        )
        for index, table in enumerate(tables):
            if staging_root.holds(partition_dir := f"{staging_dir}/table_no={index}"):
                table.commit(staging_root / partition_dir, batch_name)


def append_or_quarantine(
    df: DataFrame, table: AppendTable, quarantine: AppendTable, batch_name: str
) -> None:
    """Append rows with a non-null ``reason`` to ``quarantine`` and the rest to ``table``."""
    append_to_tables(
        df, [quarantine, table], F.col("reason").isNull().cast("int"), batch_name
    )


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key, maintained through upserts.

    Rows are hashed into ``buckets`` by ``bucket_by``, which defaults to the full key; neither may
    change once the table exists. An upsert writes only the incoming rows, and a lookup reads only
    the buckets of its keys. A bucket with more than ``fold_after`` commits is compacted into a base
    commit, so reads do not degrade over time. Unchanged buckets are never rewritten.
    """

    _BASE = "-base"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        fold_after: int = 32,
        bucket_by: Sequence[str] | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.fold_after = fold_after
        self.bucket_by = list(bucket_by or keys)
        self.buckets = buckets
        self.folder = Folder(spark, path)
        self._bucket_column = f"bucket_of_{buckets}"
        self._buckets_of: dict[str, set[int]] = {}
        self._written_here: set[str] = set()

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self.folder.names()

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``like`` on the key columns it has."""
        buckets = range(self.buckets)
        if (
            like is not None
            and set(self.bucket_by) <= set(like.columns)
            and not self.is_new()
        ):
            buckets = [
                bucket for (bucket,) in like.select(self._bucket()).distinct().collect()
            ]
        return self._merged(self._live(buckets), like)

    def upsert(
        self,
        df: DataFrame,
        batch_name: str | None = None,
        delete_if: Column | None = None,
    ) -> None:
        """Insert or replace rows by key, unless ``batch_name`` is already committed.

        ``df`` must have at most one row per key. A row matching ``delete_if`` deletes its key.
        """
        active = self._live(range(self.buckets))
        if to_compact := {
            bucket: commits
            for bucket, commits in active.items()
            if len(commits) > self.fold_after
        }:
            # Retain newly compacted commits until the next compaction, for in-flight readers.
            for name in self._written_here.intersection(self.superseded()):
                self.folder.discard(name)
                self._written_here.remove(name)
            self._commit(
                self._merged(to_compact),
                new_batch_name() + self._BASE,
                folded=to_compact,
            )
        self._commit(df, batch_name or new_batch_name(), delete_if)

    def superseded(self) -> list[str]:
        """List the commit directories that reads no longer need.

        This instance cleans up only the commits it wrote. The table's owner must remove the rest.
        """
        active = {
            name
            for commits in self._live(range(self.buckets)).values()
            for name in commits
        }
        return [name for name in self.folder.names()[:-1] if name not in active]

    def _bucket(self) -> Column:
        string_columns = [F.col(name).cast("string") for name in self.bucket_by]
        return F.pmod(F.xxhash64(*string_columns), F.lit(self.buckets))

    def _part(self, commit: str, bucket: int) -> str:
        return self.folder / f"{commit}/{self._bucket_column}={bucket}"

    def _live(self, buckets: Iterable[int]) -> dict[int, list[str]]:
        """Map each bucket to its active commits, from the newest back to its latest base commit."""
        active = {bucket: [] for bucket in buckets}
        pending_buckets = set(active)
        for name in reversed(self.folder.names()):
            if not pending_buckets:
                break
            if name not in self._buckets_of:
                partitions = [
                    entry.split("=")
                    for entry in Folder(self.spark, self.folder / name).names()
                ]
                if any(column != self._bucket_column for column, _ in partitions):
                    raise ValueError(
                        f"{self.folder.path} does not have {self.buckets} buckets"
                    )
                self._buckets_of[name] = {int(bucket) for _, bucket in partitions}
            for bucket in pending_buckets & self._buckets_of[name]:
                active[bucket].append(name)
            if name.endswith(self._BASE):
                pending_buckets -= self._buckets_of[name]
        return active

    def _merged(
        self, active: dict[int, list[str]], like: DataFrame | None = None
    ) -> DataFrame:
        paths = [
            self._part(name, bucket) for bucket in active for name in active[bucket]
        ]
        reader = self.spark.read.schema(
            f"{self.schema}, _version bigint, _deleted boolean"
        )
        df = reader.parquet(*paths, recursiveFileLookup=True)
        data_columns = df.columns[:-2]
        if not paths:
            df = df.limit(0)
        if like is not None:
            df = null_safe_semi_join(
                df, like, [key for key in self.keys if key in like.columns]
            )
        if any(len(commits) > 1 for commits in active.values()):
            df = max_row_per_key(df, self.keys, ["_version"])
        return df.where(~F.col("_deleted")).select(*data_columns)

    def _commit(
        self,
        df: DataFrame,
        batch_name: str,
        delete_if: Column | None = None,
        folded: Iterable[int] = (),
    ) -> None:
        commits = [name.split("-", 1) for name in self.folder.names()]
        version = int(commits[-1][0]) + 1 if commits else 0
        metadata_columns = {
            "_version": F.lit(version).cast("long"),
            "_deleted": (
                F.lit(False) if delete_if is None else delete_if.eqNullSafe(True)
            ),
            self._bucket_column: self._bucket(),
        }
        with self.folder.draft() as staging_dir:
            # Compute replayed batches too: a stateful stream must be consumed to commit its state.
            bucketed_df = df.withColumns(metadata_columns).hint(
                "rebalance", self._bucket_column
            )
            bucketed_df.write.partitionBy(self._bucket_column).parquet(
                self.folder / staging_dir
            )
            for bucket in folded:
                Folder(self.spark, self._part(staging_dir, bucket)).create()
            if all(batch_name != name for _, name in commits):
                name = f"{version:012d}-{batch_name}"
                self.folder.adopt(self.folder / staging_dir, name)
                self._written_here.add(name)
