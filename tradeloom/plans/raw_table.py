"""Raw table maintenance jobs: latest records, offset gaps, late arrivals and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import positions, raw_table
from tradeloom.sources.dataset import Dataset
from tradeloom.sources.workspace import new_temp_path


def _read_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("trades_stream")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table and flatten its record metadata."""
    return _read_raw_table(spark, data_dir).select(
        "row_id", "record_metadata.*", "trade_msg", "msg_timestamp"
    )


def latest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 raw rows by envelope timestamp, to check that messages are arriving."""
    return raw_table.get_latest_rows(_read_raw_table(spark, data_dir)).select(
        "row_id",
        "recency",
        "record_metadata.partition_id",
        "record_metadata.record_offset",
        "msg_timestamp",
        "trade_msg",
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topic offset ranges that were never ingested. No rows means the table is complete."""
    return positions.offset_gaps(_read_raw_table(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late rows, such as backfill, timestamped over a minute behind their partition."""
    return positions.find_late_arrivals(_read_raw_table(spark, data_dir))


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the raw table by day, and count retained and duplicate records."""
    return raw_table.compact(
        _read_raw_table(spark, data_dir), new_temp_path(spark, "compacted")
    )
