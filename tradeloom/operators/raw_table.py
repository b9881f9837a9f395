"""Inspect, deduplicate and compact the raw table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.text import byte_count
from tradeloom.functions.times import sent_time, utc_date
from tradeloom.operators.joins import broadcast_if_small
from tradeloom.sources.workspace import materialize

_CANDIDATE_ROW_BYTES = 16


def select_with_offsets(raw: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``row_id``, its source partition and offset, and any ``extra_cols``."""
    return raw.select(
        "row_id",
        "record_metadata.partition_id",
        "record_metadata.record_offset",
        *extra_cols,
    )


def get_latest_rows(raw: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` latest rows by envelope timestamp, ranked from 1 in ``recency``.

    Rows are ranked on two narrow columns, so payloads are read only where a selected row is stored.
    """
    by_time = raw.orderBy(F.desc_nulls_last("msg_timestamp"), "row_id")
    latest_ids = [row.row_id for row in by_time.limit(n).select("row_id").collect()]
    recency = F.array_position(
        F.lit(latest_ids).cast("array<bigint>"), F.col("row_id")
    ).cast("int")
    latest_rows = raw.where(F.col("row_id").isin(latest_ids)).withColumn(
        "recency", recency
    )
    return latest_rows.orderBy("recency").limit(n)


def sent_day() -> Column:
    """Return the UTC date of the envelope timestamp, or null if it is missing or implausible."""
    return utc_date(sent_time(F.col("msg_timestamp"))).alias("sent_day")


def deduplicate_rows(raw: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``row_id``, keeping the lowest ID.

    Candidate duplicates are found by hashing narrow columns, so only their payloads are compared.
    """
    metadata_hash = F.xxhash64("record_metadata", "msg_timestamp")
    duplicate_hashes = (
        raw.groupBy(metadata_hash.alias("suspect"))
        .count()
        .where("count > 1")
        .drop("count")
    )
    candidates = broadcast_if_small(materialize(duplicate_hashes), _CANDIDATE_ROW_BYTES)
    is_candidate = metadata_hash == F.col("suspect")
    content_cols = [name for name in raw.columns if name != "row_id"]
    grouped = raw.join(candidates, is_candidate, "left_semi").groupBy(*content_cols)
    deduplicated = grouped.agg(F.min("row_id").alias("row_id"))
    return raw.join(candidates, is_candidate, "left_anti").unionByName(deduplicated)


def compact(raw: DataFrame, path: str) -> DataFrame:
    """Deduplicate the rows and write them to ``path``, partitioned by ``sent_day``.

    Uses dynamic partition overwrite, so only days present in ``raw`` are replaced. Returns
    statistics for each partition written.
    """
    raw = raw.drop("sent_day")
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    by_day = deduplicate_rows(raw).select("*", sent_day()).hint("rebalance", "sent_day")
    writer = by_day.write.partitionBy("sent_day").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)

    written = raw.sparkSession.read.schema(by_day.schema).parquet(path)
    output_rows = written.select(
        "sent_day", "row_id", byte_count(F.col("trade_msg")).alias("size")
    )
    input_rows = raw.select(sent_day(), F.lit(1).alias("given"))
    stats = (
        output_rows.unionByName(input_rows, allowMissingColumns=True)
        .groupBy("sent_day")
        .agg(
            F.count("row_id").alias("rows_kept"),
            (F.sum("given") - F.count("row_id")).alias("rows_dropped"),
            F.min("row_id").alias("first_row_id"),
            F.sum("size").alias("payload_bytes"),
        )
    )
    return stats.dropna(subset="rows_dropped")
