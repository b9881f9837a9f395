"""Parse raw documents into typed reports and resolve each trade's versions.

Analyses take the output of ``reports`` or ``current_reports`` and declare the fields they need.
To run several of them, extract all their fields once, persist the result and pass that table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.xml_readers import Reader, first, if_tag, read_xml, struct_of
from tradeloom.operators.ordering import max_row_per_key
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary

VERSION_KEY = ("trade_id", "sequence_no")
STATUS_FIELDS = ("event_name", "clearing_status")
TENOR_FIELDS = ("start_date", "end_date")
DAYS_PER_YEAR = 365.25


def with_fields(
    df: DataFrame,
    names: Iterable[str],
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    **section_readers: Reader,
) -> DataFrame:
    """Add ``is_report``, the named fields and a column per section reader, parsing the XML once.

    If ``trade_msg`` is not a report, all added columns except ``is_report`` are null.
    """
    all_fields = vocabulary.fields()
    fields = {name: all_fields[name] for name in names}
    field_readers = {name: first(field.path) for name, field in fields.items()}
    reader = if_tag(vocabulary.root_tag, struct_of(**field_readers, **section_readers))
    report = F.col("_report")
    return df.withColumn("_report", read_xml(reader)("trade_msg")).select(
        *df.columns,
        report.isNotNull().alias("is_report"),
        *[field.value(report[name]).alias(name) for name, field in fields.items()],
        *[report[name].alias(name) for name in section_readers],
    )


def reports(
    raw: DataFrame,
    names: Iterable[str],
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    **section_readers: Reader,
) -> DataFrame:
    """Return ``row_id``, ``arrived_at`` and the requested columns for each raw report row."""
    arrived_at = F.col("record_metadata.create_time").alias("arrived_at")
    parsed_df = with_fields(
        raw.select("row_id", arrived_at, "trade_msg"),
        names,
        vocabulary,
        **section_readers,
    )
    return parsed_df.where("is_report").drop("is_report", "trade_msg")


def versions(reports_df: DataFrame) -> DataFrame:
    """Keep the last ingested report per trade and sequence number, with a count of ``copies``."""
    keyed_df = reports_df.dropna(subset=list(VERSION_KEY))
    return max_row_per_key(
        keyed_df, VERSION_KEY, ["row_id"], F.count("*").alias("copies")
    )


def current(reports_df: DataFrame) -> DataFrame:
    """Return each trade's current report: highest sequence number, then highest ``row_id``."""
    keyed_df = reports_df.dropna(subset=list(VERSION_KEY))
    return max_row_per_key(keyed_df, ["trade_id"], ["sequence_no", "row_id"])


def current_reports(
    raw: DataFrame,
    names: Iterable[str],
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    **section_readers: Reader,
) -> DataFrame:
    """Return the current report of each trade in the raw table, with the requested columns."""
    return current(
        reports(raw, [*VERSION_KEY, *names], vocabulary, **section_readers).drop(
            "arrived_at"
        )
    )


def is_open() -> Column:
    """Return whether a report's trade is cleared and has not ended. Never null."""
    return F.col("clearing_status").eqNullSafe("Cleared") & ~F.col(
        "event_name"
    ).eqNullSafe("Ended")


def tenor_in_years() -> Column:
    """Return the time from a report's start date to its end date, in years."""
    return F.datediff("end_date", "start_date") / DAYS_PER_YEAR


def decimal_sum(amount: Column) -> Column:
    """Sum amounts as a maximum-precision decimal. The result is null if all amounts are null."""
    return F.sum(amount).cast("decimal(38,2)")
