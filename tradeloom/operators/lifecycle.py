"""Trade lifecycle analysis: version history, amendments and reporting anomalies.

Each function takes typed reports with the fields in the corresponding ``*_FIELDS`` constant.
``find_sequence_gaps`` only requires ``VERSION_KEY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.times import MICROS_PER_SECOND, micros_between, millis_between
from tradeloom.operators.joins import with_group_aggregates
from tradeloom.operators.ordering import find_missing_ranges, with_next, with_previous
from tradeloom.operators.reports import STATUS_FIELDS, VERSION_KEY, versions
from tradeloom.sources.workspace import materialize

AUDITED_FIELDS = (
    "party1",
    "party2",
    "broker",
    "clearing_status",
    "currency",
    "notional",
    "end_date",
)
BOOKING_TERMS = ("party1", "party2", "currency", "notional", "end_date")

HISTORY_FIELDS = (*VERSION_KEY, "created_at", *STATUS_FIELDS, "notional")
AMENDMENT_FIELDS = (*VERSION_KEY, *AUDITED_FIELDS)
BOOKING_FIELDS = (*VERSION_KEY, "created_at", *BOOKING_TERMS)
COLLISION_FIELDS = ("trade_id", "uti", "created_at")


def build_version_history(report_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 trade history: each version is valid until the next one is created."""
    history = versions(report_rows.select("row_id", *HISTORY_FIELDS))
    with_lead = with_next(
        history, ["trade_id"], ["sequence_no"], "next", F.struct("created_at")
    )
    return with_lead.select(
        *VERSION_KEY,
        "row_id",
        "copies",
        F.col("created_at").alias("valid_from"),
        F.col("next.created_at").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
        *STATUS_FIELDS,
        "notional",
    )


def find_amendments(
    report_rows: DataFrame, fields: Sequence[str] = AUDITED_FIELDS
) -> DataFrame:
    """Return one row per field changed since a trade's previous version, with values as strings."""
    history = versions(report_rows.select("row_id", *VERSION_KEY, *fields))
    with_lag = with_previous(
        history, ["trade_id"], ["sequence_no"], "old", F.struct("sequence_no", *fields)
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col("old.sequence_no").alias("previous_sequence_no"),
            F.col("old")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in fields
    ]
    return (
        with_lag.dropna(subset="old")
        .select(*VERSION_KEY, F.inline(F.array(*comparisons)))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def find_sequence_gaps(report_rows: DataFrame) -> DataFrame:
    """Find each trade's ranges of missing sequence numbers, from 1 to the highest received."""
    version_keys = report_rows.select(*VERSION_KEY).dropna()
    return find_missing_ranges(
        version_keys, ["trade_id"], "sequence_no", expected_from=1
    )


def find_double_bookings(
    report_rows: DataFrame, within_seconds: int = 600
) -> DataFrame:
    """Find trades first booked at most ``within_seconds`` after another with the same terms.

    Each booking is compared only with its immediate predecessor, which avoids a pairwise self-join.
    """
    first_reports = report_rows.where(F.col("sequence_no") == 1).select(
        "row_id", *BOOKING_FIELDS
    )
    bookings = (
        versions(first_reports)
        .select("trade_id", "created_at", *BOOKING_TERMS)
        .dropna()
    )
    order_by = ["created_at", "trade_id"]
    with_lag = with_previous(
        bookings, BOOKING_TERMS, order_by, "earlier", F.struct(*order_by)
    )
    timestamps = (F.col("earlier.created_at"), F.col("created_at"))
    return with_lag.where(
        micros_between(*timestamps) <= within_seconds * MICROS_PER_SECOND
    ).select(
        "trade_id",
        F.col("earlier.trade_id").alias("earlier_trade_id"),
        millis_between(*timestamps).alias("gap_ms"),
        "party1",
        "notional",
    )


def find_id_collisions(report_rows: DataFrame) -> DataFrame:
    """Find trade IDs assigned to multiple UTIs, returning one row per trade ID and UTI."""
    transactions = materialize(
        report_rows.dropna(subset=["trade_id", "uti"])
        .groupBy("trade_id", "uti")
        .agg(
            F.count("*").alias("report_count"),
            F.min("created_at").alias("first_created"),
        )
    )
    uti_counts = with_group_aggregates(
        transactions, ["trade_id"], F.count("*").alias("uti_count")
    )
    return uti_counts.where(F.col("uti_count") > 1)
