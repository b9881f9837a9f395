"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.times import millis_between

# 2 ** 14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The quantile rank error is at most 1/10,000 of the row count.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
_MERGE_TASKS = 256

DELAY_FIELDS = ("venue", "created_at")
DAILY_COLUMNS = ("tradesource", "trade_date", "murex_trade_id")
PAIR_COLUMNS = ("party1", "party2")


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of non-null values, hashed so that empty strings are counted."""
    return F.hll_sketch_agg(F.xxhash64(value), _REGISTER_BITS)


def estimate_distinct_count(sketch: Column, at_most: Column) -> Column:
    """Estimate the distinct count from a sketch, capped at the known total ``at_most``."""
    return F.least(F.hll_sketch_estimate(sketch), at_most)


def build_daily_trade_sketches(trades_df: DataFrame) -> DataFrame:
    """Build one sketch of trade IDs per source and day from rows with the trade columns."""
    trade_day = F.regexp_substr("trade_date", F.lit(r"\A\d{4}-\d\d-\d\d"))
    return (
        trades_df.withColumn("trade_day", trade_day)
        .dropna(subset=["murex_trade_id", "trade_day"])
        .groupBy("tradesource", "trade_day")
        .agg(
            F.count("*").alias("message_count"),
            distinct_sketch(F.col("murex_trade_id")).alias("sketch"),
        )
    )


def estimate_distinct_trades(daily_df: DataFrame) -> DataFrame:
    """Estimate distinct trades per source and day from sketches, with a rollup as day ``all``."""
    overall_df = daily_df.groupBy("tradesource").agg(
        F.lit("all").alias("trade_day"),
        F.sum("message_count").alias("message_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    estimate = estimate_distinct_count(F.col("sketch"), at_most=F.col("message_count"))
    return (
        daily_df.unionByName(overall_df)
        .withColumn("approx_trades", estimate)
        .drop("sketch")
    )


def compute_delay_quantiles(reports_df: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quantiles of creation-to-arrival delay per venue."""
    delay_ms = millis_between(F.col("created_at"), F.col("arrived_at"))
    delays_df = reports_df.select("venue", delay_ms.alias("delay")).dropna(
        subset="delay"
    )
    quantiles = F.percentile_approx(
        "delay", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return delays_df.groupBy("venue").agg(
        F.count("*").alias("report_count"),
        F.min("delay").alias("min_ms"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        F.max("delay").alias("max_ms"),
    )


def find_frequent_pairs(trades_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the ``party1``/``party2`` pairs that account for at least ``min_share`` of messages.

    Frequent-item sketches are built in one pass, with a count error below a quarter of
    ``min_share`` regardless of row order. Every heavy hitter is therefore returned, and no pair
    below half of ``min_share`` is.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(12 / min_share)
    pairs_df = (
        trades_df.select(*PAIR_COLUMNS)
        .dropna()
        .select(F.to_json(F.struct("*")).alias("pair"))
    )
    # Merge the sketches in two stages so that no single task has to read all of them.
    partial_df = pairs_df.groupBy(F.spark_partition_id() % _MERGE_TASKS).agg(
        F.expr(f"approx_top_k_accumulate(pair, {max_items_tracked})").alias("summary"),
        F.count("*").alias("messages"),
    )
    # Group by a constant so that empty input produces no rows rather than an empty sketch.
    overall_df = partial_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(summary, {max_items_tracked})").alias("summary"),
        F.sum("messages").alias("total_messages"),
    )
    frequent_pairs = F.inline(F.expr(f"approx_top_k_estimate(summary, {top_k})"))
    return (
        overall_df.select(
            frequent_pairs.alias("pair", "approx_messages"), "total_messages"
        )
        .where(F.col("approx_messages") >= F.col("total_messages") * (0.75 * min_share))
        .withColumn("pair", F.from_json("pair", "party1 string, party2 string"))
        .select("pair.*", "approx_messages", "total_messages")
    )
