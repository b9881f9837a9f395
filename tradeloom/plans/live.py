"""Streaming jobs over the raw table. Each processes all available input and returns its table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradeloom.sources.dataset import Dataset
from tradeloom.sources.workspace import new_temp_path
from tradeloom.streaming.clearing import ClearingMatch
from tradeloom.streaming.delivery import MessageDeduplicator, PartyEnrichment
from tradeloom.streaming.job import StreamJob
from tradeloom.streaming.monitors import MinuteCounts, RejectRate
from tradeloom.streaming.open_notional import OpenNotional
from tradeloom.streaming.sessions import PortfolioSessions
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def _run_job_and_read_table(
    job_factory: Callable[[DataFrame, str, str], StreamJob], raw_df: DataFrame
) -> DataFrame:
    work_dir = new_temp_path(raw_df.sparkSession, "live")
    return (
        job_factory(raw_df, f"{work_dir}/table", f"{work_dir}/progress")
        .drain()
        .table.read()
    )


def stream_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows and bytes per minute of envelope time, including backfilled records."""
    return _run_job_and_read_table(
        MinuteCounts, Dataset(spark, data_dir).stream("trades_stream")
    )


def stream_reject_rate(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Monitor the payload reject rate over a one-hour sliding window, alerting when it is high."""
    job_factory = partial(RejectRate, vocabulary=vocabulary)
    return _run_job_and_read_table(
        job_factory, Dataset(spark, data_dir).document_stream()
    )


def stream_dedup_messages(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Deduplicate messages, emitting each exactly once however often or late it is resent."""
    job_factory = partial(MessageDeduplicator, vocabulary=vocabulary)
    return _run_job_and_read_table(
        job_factory, Dataset(spark, data_dir).document_stream()
    )


def stream_party_enrich(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Enrich incoming reports with party names and owners, and flag unknown portfolios."""
    dataset = Dataset(spark, data_dir)
    job_factory = partial(
        PartyEnrichment,
        directory=dataset.table("party_directory"),
        vocabulary=vocabulary,
    )
    return _run_job_and_read_table(job_factory, dataset.document_stream())


def stream_clearing_match(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Match each booking to its clearing decision within one hour, keeping unmatched bookings."""
    job_factory = partial(ClearingMatch, vocabulary=vocabulary)
    return _run_job_and_read_table(
        job_factory, Dataset(spark, data_dir).document_stream()
    )


def stream_portfolio_sessions(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Sessionize each portfolio's reports, splitting on inactivity gaps of over 30 minutes."""
    job_factory = partial(PortfolioSessions, vocabulary=vocabulary)
    return _run_job_and_read_table(
        job_factory, Dataset(spark, data_dir).document_stream()
    )


def stream_open_notional(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Track open trades and notional per portfolio as amendments supersede earlier reports."""
    job_factory = partial(OpenNotional, vocabulary=vocabulary)
    return _run_job_and_read_table(
        job_factory, Dataset(spark, data_dir).document_stream()
    )
