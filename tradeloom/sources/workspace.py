"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tradeloom.session import tuned
from tradeloom.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_WORKING_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory configured by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then uses a temporary directory removed on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tradeloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that a plan can reuse it without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a working table and read it back.

    Unlike a checkpoint, this gives Spark accurate size statistics, so an iterative algorithm can
    replan its joins on each iteration without compounding size estimates.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, "working-table")
    # Shuffle files are not needed after the write, so free their disk space immediately.
    with tuned(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _WORKING_TABLES[table] = path
    return table


def drop_working_table(table: DataFrame) -> None:
    """Delete a working table after its last read. Pass the exact DataFrame ``stored`` returned."""
    if path := _WORKING_TABLES.pop(table, None):
        parent_dir, _, name = path.rpartition("/")
        Folder(table.sparkSession, parent_dir).discard(name)


def stored_with_count(df: DataFrame, count: Column) -> tuple[DataFrame, int]:
    """Like ``stored``, but also return the ``count`` aggregate observed during the write."""
    observation = Observation()
    table = stored(df.observe(observation, count.alias("count")))
    # Spark drops the observation when it optimizes away an empty plan.
    metrics = observation.get
    return table, metrics["count"] if metrics else table.agg(count).first()[0]
