"""Monitoring of scheduled jobs based on the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.models import regressions
from tradeloom.operators import runs
from tradeloom.sources.dataset import Dataset


def _read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("task_runs")


def last_hour_of_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every parse run scheduled in the last hour that the log covers."""
    run_log = _read_run_log(spark, data_dir)
    return runs.get_recent_runs(run_log, now=runs.get_latest_scheduled_time(run_log))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten parse runs per feed in the last hour that the log covers."""
    latest_runs = runs.get_latest_runs_per_feed(last_hour_of_runs(spark, data_dir))
    outcome_columns = ["run_state", "input_rows", "duration_ms", "error_text"]
    return latest_runs.select(
        "run_id", "feed", "recency", "scheduled_time", *outcome_columns
    )


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by task and hour: outcomes, row counts, typical duration and runs over a minute."""
    return runs.compute_hourly_health(_read_run_log(spark, data_dir))


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each task's outages (consecutive failed runs) and their recovery times."""
    return runs.find_failure_streaks(_read_run_log(spark, data_dir))


def derived_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from parsing to derived table refresh against the one-minute target."""
    return runs.compute_refresh_lag(_read_run_log(spark, data_dir))


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each task's fixed and per-row cost to predict how many rows it handles in a minute."""
    return regressions.fit_run_duration_model(_read_run_log(spark, data_dir))
