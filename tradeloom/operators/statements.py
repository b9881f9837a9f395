"""Publish, parse and reconcile XML statements uploaded by other firms."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tradeloom.functions.xml_readers import (
    Path,
    attribute,
    first,
    iter_root_children,
    raw_root_name,
)
from tradeloom.operators.export import EXPORT_COLUMNS
from tradeloom.operators.ordering import max_row_per_key
from tradeloom.sources.stage import SAFE_FILE_NAME_PATTERN, Stage
from tradeloom.sources.xml_files import ROOT_TAG, ROW_TAG

# Statement column -> the report field it must match.
RECONCILED_COLUMNS = {
    "clearingdco": "house",
    "party1": "party1",
    "party2": "party2",
    "tradesource": "venue",
    "usi": "uti",
}

# When a trade has multiple rows, the last one in this sort order is kept.
LISTING_ORDER = ("uploaded_at", "file_id", "row_position")

_ROWS_PER_CHUNK = 10_000
_INBOX_FILENAME_PATTERN = r"\Aupload_(-?\d+)_(-?\d+)\.xml\z"


def publish_uploads(uploads_df: DataFrame, stage: Stage) -> DataFrame:
    """Stage the latest upload per file name and return the uploads rejected for unsafe names."""
    is_safe = F.col("file_name").rlike(SAFE_FILE_NAME_PATTERN)
    latest_df = max_row_per_key(
        uploads_df.where(is_safe), ["file_name"], ["uploaded_at", "file_id"]
    )
    stage.put(latest_df.select("file_name", F.col("file_text").alias("content")))
    return (
        uploads_df.where(~is_safe)
        .drop("file_text")
        .withColumn("reason", F.lit("unsafe_name"))
    )


def deliver_uploads(uploads_df: DataFrame, inbox: Stage) -> None:
    """Write every upload to the inbox as ``upload_<file_id>_<upload time in microseconds>.xml``."""
    file_name = F.format_string(
        "upload_%s_%s.xml", "file_id", F.unix_micros("uploaded_at")
    )
    inbox.put(
        uploads_df.select(
            file_name.alias("file_name"), F.col("file_text").alias("content")
        )
    )


def files_to_uploads(files_df: DataFrame) -> DataFrame:
    """Convert staged files to upload rows.

    Files not named by ``deliver_uploads`` use a hash of the file name as ``file_id`` and the
    modification time as ``uploaded_at``.
    """

    def extract_number(group: int) -> Column:
        return F.regexp_extract("file_name", _INBOX_FILENAME_PATTERN, group).try_cast(
            "long"
        )

    return files_df.select(
        F.coalesce(extract_number(1), F.xxhash64("file_name")).alias("file_id"),
        "file_name",
        F.coalesce(F.timestamp_micros(extract_number(2)), "modified_at").alias(
            "uploaded_at"
        ),
        F.col("content").alias("file_text"),
    )


def parse_statement_rows(uploads_df: DataFrame) -> DataFrame:
    """Return one row per ``row`` element, or one row with a ``reason`` for an unreadable upload.

    Each value comes from the child element of that name, falling back to the attribute if there is
    no such child. Spark's XML reader is not used because a truncated file must produce no data
    rows. Each file is validated first, then its rows are streamed without building the full tree.
    """
    readers = [
        (first(Path() / name.upper()).read, attribute(name.upper()).read)
        for name in EXPORT_COLUMNS
    ]
    upload_columns = ["file_id", "file_name", "uploaded_at"]
    string_fields = dict.fromkeys([*EXPORT_COLUMNS, "reason"], pa.string())
    row_type = pa.struct({"row_position": pa.int32(), **string_fields})
    null_values = [None] * (len(readers) + 1)
    root_tag = ROOT_TAG
    row_tag = ROW_TAG

    def parse_document(document: bytes | None) -> Iterator[tuple]:
        if (root_name := raw_root_name(document)) != root_tag:
            yield *null_values, "wrong_root" if root_name else "malformed"
            return
        rows = (child for child in iter_root_children(document) if child.tag == row_tag)
        for position, row in enumerate(rows, start=1):
            values = (
                read_attribute(row) if (text := read_child(row)) is None else text
                for read_child, read_attribute in readers
            )
            yield position, *(value or None for value in values), None

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = enumerate(batch["file_text"])
            rows = (
                (index, row)
                for index, text in files
                for row in parse_document(text.as_py())
            )
            while chunk := list(islice(rows, _ROWS_PER_CHUNK)):
                file_indices, values = zip(*chunk)
                columns = [
                    *batch.select(upload_columns).take(list(file_indices)),
                    *pa.array(values, row_type).flatten(),
                ]
                yield pa.record_batch(columns, [*upload_columns, *row_type.names])

    files_df = uploads_df.select(*upload_columns, F.col("file_text").cast("binary"))
    return files_df.mapInArrow(
        parse_batches, StructType([*files_df.schema[:-1], *from_arrow_type(row_type)])
    )


def get_latest_statement_rows(
    statements_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return the most recently uploaded statement row for each trade ID."""
    keyed_df = statements_df.dropna(subset="murex_trade_id")
    return max_row_per_key(keyed_df, ["murex_trade_id"], LISTING_ORDER, *aggregates)


def reconcile(statements_df: DataFrame, trades_df: DataFrame) -> DataFrame:
    """Compare each trade's latest statement row with its current report.

    The ``outcome`` is ``only_file``, ``only_report``, ``match`` or ``break``. For a break,
    ``differences`` lists the mismatched statement columns.
    """
    latest_df = get_latest_statement_rows(
        statements_df.select("murex_trade_id", *LISTING_ORDER, *RECONCILED_COLUMNS)
    ).select(
        F.col("murex_trade_id").alias("trade_id"),
        F.struct("file_id", *RECONCILED_COLUMNS).alias("theirs"),
    )
    reports_df = trades_df.select(
        "trade_id", F.struct("row_id", *RECONCILED_COLUMNS.values()).alias("ours")
    )
    mismatched_columns = [
        F.when(~F.col("theirs")[column].eqNullSafe(F.col("ours")[field]), column)
        for column, field in RECONCILED_COLUMNS.items()
    ]
    differences = F.concat_ws(",", *mismatched_columns)
    outcome = (
        F.when(F.col("ours").isNull(), "only_file")
        .when(F.col("theirs").isNull(), "only_report")
        .when(differences == "", "match")
        .otherwise("break")
    )
    return latest_df.join(reports_df, "trade_id", "full").select(
        "trade_id",
        outcome.alias("outcome"),
        F.when(outcome == "break", differences).alias("differences"),
        "theirs.file_id",
        "ours.row_id",
    )
