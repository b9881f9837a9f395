"""Completeness and freshness metrics for a running feed, computed from its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.times import sent_time
from tradeloom.functions.variants import number_at, string_at
from tradeloom.operators.runs import PARSE_TASK, SUCCEEDED
from tradeloom.streaming.feed import RoutedFeed, register_feed


def get_partition_status(
    spark: SparkSession, folder: str, prefix: str = "feed"
) -> DataFrame:
    """Return the current status of the feed in ``folder``, one row per partition with raw rows.

    ``missing_offsets`` counts offsets between the minimum and maximum that have no raw row. When
    there is no backlog, ``message_rows`` equals ``derived_rows``, and ``logged_rows``, the total
    input of all successful parse runs, equals the sum of ``raw_rows``.
    """
    register_feed(spark, folder, prefix)
    raw_df, messages_df, trades_df, runs_df = (
        spark.table(f"{prefix}_{name}")
        for name in ("raw", "messages", "trades", "runs")
    )
    parse_runs_df = runs_df.where(
        (F.col("task_name") == PARSE_TASK) & (F.col("run_state") == SUCCEEDED)
    )
    offset = F.col("record_metadata.record_offset")
    return (
        raw_df.join(
            messages_df.selectExpr("row_id", "true AS is_parsed"), "row_id", "left"
        )
        .join(
            trades_df.selectExpr("row_id", "true AS is_derived", "trade_date"),
            "row_id",
            "left",
        )
        .groupBy("record_metadata.partition_id")
        .agg(
            F.count("*").alias("raw_rows"),
            (F.max(offset) - F.min(offset) + 1 - F.count("*")).alias("missing_offsets"),
            F.max(sent_time(F.col("msg_timestamp"))).alias("last_sent"),
            F.count("is_parsed").alias("message_rows"),
            F.count("is_derived").alias("derived_rows"),
            F.max("trade_date").alias("last_trade_date"),
        )
        .withColumn(
            "logged_rows", parse_runs_df.agg(F.zeroifnull(F.sum("input_rows"))).scalar()
        )
    )


def get_record_outcomes(feed: RoutedFeed) -> DataFrame:
    """Return each ingested record's outcome, with its extra envelope keys, sender and trade."""
    extra_keys = F.sort_array(F.map_keys("extras"))
    return feed.records().select(
        "target_table",
        "partition_id",
        "record_offset",
        F.when(F.size(extra_keys) > 0, F.array_join(extra_keys, ",")).alias(
            "extra_keys"
        ),
        string_at(F.col("extras")["source_app"]).alias("source_app"),
        number_at(F.col("extras")["attempt"]).alias("attempt"),
        F.col("trade").isNotNull().alias("accepted"),
        "trade.murex_trade_id",
        "trade.usi",
        "trade.party1",
    )
