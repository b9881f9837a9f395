"""Monitoring reports on the streaming jobs' run log. Duplicate log entries count once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.times import (
    DAY,
    HOUR,
    floor_div,
    period_start,
    subtract_seconds,
)
from tradeloom.operators.ordering import top_n_per_key, with_next

PARSE_TASK = "parse_messages"
REFRESH_TASK = "refresh_derived"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
SCHEDULE_MS = 60_000
TASK_KEYS = ("feed", "task_name")


def deduplicate_runs(runs_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``run_id`` and the given columns, dropping duplicate rows."""
    return runs_df.select("run_id", *columns).distinct()


def get_latest_scheduled_time(runs_df: DataFrame) -> Column:
    """Return the latest scheduled time as a literal, so filters on it can be pushed down."""
    micros = runs_df.agg(F.unix_micros(F.max("scheduled_time"))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("long"))


def get_recent_runs(
    runs_df: DataFrame,
    task_name: str = PARSE_TASK,
    now: Column | None = None,
    lookback_seconds: int = HOUR,
) -> DataFrame:
    """Return a task's runs scheduled since ``now`` (default: current time) minus the lookback."""
    cutoff = subtract_seconds(
        F.current_timestamp() if now is None else now, lookback_seconds
    )
    recent_df = runs_df.where(
        (F.col("task_name") == task_name) & (F.col("scheduled_time") >= cutoff)
    )
    return recent_df.distinct()


def get_latest_runs_per_feed(runs_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest ``count`` runs per feed, with a 1-based ``recency`` rank."""
    order_by = [F.desc("scheduled_time"), F.desc("run_id")]
    return top_n_per_key(runs_df, ["feed"], order_by, count, "recency")


def compute_hourly_health(
    runs_df: DataFrame, schedule_ms: int = SCHEDULE_MS
) -> DataFrame:
    """Count outcomes per task and hour, with rows, median duration and overruns for successes."""
    group_keys = [*TASK_KEYS, "hour_start"]
    is_success = F.col("run_state") == SUCCEEDED
    # Compute the median from a histogram so the window scans distinct durations, not every run.
    histogram_df = (
        deduplicate_runs(
            runs_df,
            *TASK_KEYS,
            "scheduled_time",
            "run_state",
            "input_rows",
            "duration_ms",
        )
        .groupBy(
            *TASK_KEYS,
            period_start(F.col("scheduled_time"), HOUR).alias("hour_start"),
            "run_state",
            F.when(is_success, F.col("duration_ms")).alias("duration"),
        )
        .agg(
            F.count("*").alias("runs"),
            F.sum(F.when(is_success, F.col("input_rows"))).alias("rows"),
        )
    )

    def count_runs_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("runs")).otherwise(0))

    timed_count = count_runs_if(F.col("duration").isNotNull())
    hour_window = Window.partitionBy(*group_keys)
    reaches_median = 2 * timed_count.over(
        hour_window.orderBy("duration")
    ) >= timed_count.over(hour_window)
    return (
        histogram_df.withColumn("past_middle", reaches_median)
        .groupBy(*group_keys)
        .agg(
            F.sum("runs").alias("run_count"),
            count_runs_if(is_success).alias("succeeded"),
            count_runs_if(F.col("run_state") == FAILED).alias("failed"),
            count_runs_if(F.col("run_state") == SKIPPED).alias("skipped"),
            F.zeroifnull(F.sum("rows")).alias("rows_in"),
            F.min(F.when(F.col("past_middle"), F.col("duration"))).alias("median_ms"),
            count_runs_if(F.col("duration") > schedule_ms).alias("overruns"),
        )
    )


def find_failure_streaks(runs_df: DataFrame) -> DataFrame:
    """Find each task's streaks of consecutive failures and the time of the next successful run."""
    completed_df = deduplicate_runs(
        runs_df.where(F.col("run_state").isin(SUCCEEDED, FAILED)),
        *TASK_KEYS,
        "scheduled_time",
        "run_state",
        "error_text",
    )
    order_by = ["scheduled_time", "run_id"]
    successful_run = F.when(F.col("run_state") == SUCCEEDED, F.struct(*order_by))
    first_failure = F.min(F.struct(*order_by, "error_text"))
    # Failures are in the same streak if and only if they share the same next successful run.
    streaks_df = (
        with_next(completed_df, TASK_KEYS, order_by, "recovery", successful_run)
        .where(F.col("run_state") == FAILED)
        .groupBy(*TASK_KEYS, "recovery")
        .agg(
            first_failure.alias("first"),
            F.max("scheduled_time").alias("last_failed"),
            F.count("*").alias("failures"),
        )
    )
    return streaks_df.select(
        F.col("first.run_id").alias("first_run_id"),
        *TASK_KEYS,
        F.col("first.scheduled_time").alias("first_failed"),
        "last_failed",
        "failures",
        F.col("recovery.scheduled_time").alias("recovered_at"),
        F.col("first.error_text").alias("first_error"),
    )


def compute_refresh_lag(runs_df: DataFrame, target_ms: int = SCHEDULE_MS) -> DataFrame:
    """Compute the lag from the end of each parse run to the end of the next refresh to start."""
    valid_df = runs_df.where(
        (F.col("run_state") == SUCCEEDED)
        & F.col("task_name").isin(PARSE_TASK, REFRESH_TASK)
        & F.col("duration_ms").between(0, DAY * 1000)
    )
    start_micros = F.unix_micros("scheduled_time")
    end_micros = start_micros + F.col("duration_ms") * 1000
    is_refresh = F.col("task_name") == REFRESH_TASK
    events_df = deduplicate_runs(
        valid_df, *TASK_KEYS, "scheduled_time", "duration_ms"
    ).select(
        "run_id",
        "feed",
        is_refresh.alias("is_refresh"),
        F.when(is_refresh, start_micros).otherwise(end_micros).alias("moment"),
        end_micros.alias("finished"),
    )
    refresh_run = F.when(F.col("is_refresh"), F.struct("run_id", "finished"))
    with_refresh_df = with_next(
        events_df, ["feed"], ["moment", "is_refresh", "run_id"], "refresh", refresh_run
    )
    lag_ms = floor_div(F.col("refresh.finished") - F.col("finished"), 1000)
    return with_refresh_df.where(~F.col("is_refresh")).select(
        "run_id",
        "feed",
        F.col("refresh.run_id").alias("refresh_run_id"),
        lag_ms.alias("lag_ms"),
        (lag_ms > target_ms).alias("over_target"),
    )
