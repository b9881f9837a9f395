"""Trade analytics jobs: version history, relationships and aggregate exposure."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import (
    exposure,
    lifecycle,
    networks,
    payments,
    shredding,
    sketches,
)
from tradeloom.operators.envelopes import filter_by_topic
from tradeloom.operators.messages import TRADE_COLUMNS, with_message_values
from tradeloom.operators.reports import VERSION_KEY, current_reports, reports
from tradeloom.operators.trade_state import TradeState
from tradeloom.sources.dataset import Dataset
from tradeloom.sources.tables import replace_table
from tradeloom.sources.workspace import new_temp_path
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def _read_reports(
    spark: SparkSession, data_dir: str, fields: Iterable[str], vocabulary: Vocabulary
) -> DataFrame:
    return reports(Dataset(spark, data_dir).documents(), fields, vocabulary)


def _trades(
    spark: SparkSession, data_dir: str, fields: Iterable[str], vocabulary: Vocabulary
) -> DataFrame:
    return current_reports(Dataset(spark, data_dir).documents(), fields, vocabulary)


def _read_messages(
    spark: SparkSession, data_dir: str, columns: Iterable[str]
) -> DataFrame:
    messages = Dataset(spark, data_dir).table("stored_messages")
    return with_message_values(
        messages, {name: TRADE_COLUMNS[name] for name in columns}
    )


def trade_state_merge(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Save each trade's current state, upsert the topic's newer reports, and return the result."""
    dataset = Dataset(spark, data_dir)
    state = TradeState(spark, f"{new_temp_path(spark, 'state')}/trades", vocabulary)
    state.load(dataset.documents())
    return state.merge(filter_by_topic(dataset.table("topic_records", spread=True)))


def trade_version_history(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Save and return a history table with the validity period of each trade version."""
    history = lifecycle.build_version_history(
        _read_reports(spark, data_dir, lifecycle.HISTORY_FIELDS, vocabulary)
    )
    return replace_table(history, new_temp_path(spark, "history"))


def amendment_diff(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Build an audit trail of field changes between consecutive versions."""
    return lifecycle.find_amendments(
        _read_reports(spark, data_dir, lifecycle.AMENDMENT_FIELDS, vocabulary)
    )


def sequence_gaps(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Find each trade's missing sequence numbers, so that a resend can be requested."""
    return lifecycle.find_sequence_gaps(
        _read_reports(spark, data_dir, VERSION_KEY, vocabulary)
    )


def trade_id_collisions(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Find trade IDs assigned to more than one transaction."""
    return lifecycle.find_id_collisions(
        _read_reports(spark, data_dir, lifecycle.COLLISION_FIELDS, vocabulary)
    )


def duplicate_bookings(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Flag duplicate bookings: the same terms under a different trade ID within ten minutes."""
    return lifecycle.find_double_bookings(
        _read_reports(spark, data_dir, lifecycle.BOOKING_FIELDS, vocabulary)
    )


def counterparty_net_notional(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Net the open fixed-rate notional by counterparty pair and currency."""
    legs = shredding.extract_open_legs(
        Dataset(spark, data_dir).documents(), exposure.NETTING_LEG_FIELDS, vocabulary
    )
    return exposure.net_fixed_notional(legs)


def fixed_payment_ladder(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Project the open book's fixed-leg payments and sum them by payer and month."""
    legs = payments.extract_fixed_legs(Dataset(spark, data_dir).documents(), vocabulary)
    return payments.build_payment_ladder(payments.generate_leg_payments(legs))


def activity_rollup(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Roll up trading by currency, day, venue and product, with subtotals at each level."""
    return exposure.activity_rollup(
        _trades(spark, data_dir, exposure.ROLLUP_FIELDS, vocabulary)
    )


def open_trades_by_day(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Reconstruct end-of-day snapshots of the open book per currency."""
    return exposure.compute_daily_open_book(
        _read_reports(spark, data_dir, exposure.BOOK_FIELDS, vocabulary)
    )


def trade_lineage(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Trace each trade's chain of replacements back to the original trade."""
    return networks.trace_trade_lineage(
        _trades(spark, data_dir, networks.LINEAGE_FIELDS, vocabulary)
    )


def linked_trade_groups(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Group trades into deals by the tickets, packages and replacements that connect them."""
    return networks.find_deal_groups(
        _trades(spark, data_dir, networks.DEAL_FIELDS, vocabulary)
    )


def party_group_totals(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Aggregate open trades up the ownership hierarchy, including all descendants of each owner."""
    trades = _trades(spark, data_dir, networks.OWNERSHIP_FIELDS, vocabulary)
    return networks.compute_ownership_totals(
        trades, Dataset(spark, data_dir).table("party_directory")
    )


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each portfolio's top three counterparties to measure concentration."""
    return networks.get_top_counterparties(
        _read_messages(spark, data_dir, networks.COUNTERPARTY_COLUMNS)
    )


def party_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank parties by centrality in the counterparty graph."""
    return networks.compute_party_centrality(
        _read_messages(spark, data_dir, networks.COUNTERPARTY_COLUMNS)
    )


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a sketch per source and day, and estimate distinct trades from the sketches alone."""
    daily_sketches = sketches.build_daily_trade_sketches(
        _read_messages(spark, data_dir, sketches.DAILY_COLUMNS)
    )
    return sketches.estimate_distinct_trades(
        replace_table(daily_sketches, new_temp_path(spark, "sketches"))
    )


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Estimate each venue's median and tail latency from report creation to arrival."""
    return sketches.compute_delay_quantiles(
        _read_reports(spark, data_dir, sketches.DELAY_FIELDS, vocabulary)
    )


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent party pairs in message traffic, using bounded memory."""
    return sketches.find_frequent_pairs(
        _read_messages(spark, data_dir, sketches.PAIR_COLUMNS)
    )
