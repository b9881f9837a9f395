"""Streaming ingestion of statement files from an inbox folder."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.export import EXPORT_COLUMNS
from tradeloom.operators.statements import (
    LISTING_ORDER,
    files_to_uploads,
    get_latest_statement_rows,
    parse_statement_rows,
)
from tradeloom.sources.stage import Stage
from tradeloom.sources.tables import DEFAULT_BUCKETS, AppendTable, KeyedTable
from tradeloom.sources.workspace import materialize
from tradeloom.streaming.job import StreamJob

LISTING_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in EXPORT_COLUMNS),
        "uploaded_at timestamp, file_id bigint, row_position int, times_listed bigint",
    ]
)


class StatementUpsert(StreamJob):
    """Upserts each trade's latest statement row and the number of times the trade was listed.

    The latest row is determined by upload time, not by file arrival order.
    """

    name = "statement_upsert"

    def __init__(
        self, inbox: Stage, table: str, progress: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(
            parse_statement_rows(files_to_uploads(inbox.stream())), progress
        )
        self.inbox = inbox
        # Statements arrive as many small files, so list and read many files per task.
        num_cores = self.spark.sparkContext.defaultParallelism
        self.settings = {
            **self.settings,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
            "spark.sql.files.openCostInBytes": "128k",
        }
        self.table = KeyedTable(
            self.spark, table, LISTING_SCHEMA, ["murex_trade_id"], buckets=buckets
        )
        self._refused = AppendTable(
            self.spark, f"{table}_quarantine", self.source.schema.toDDL()
        )

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        batch_df = materialize(batch_df)
        rejected_df = batch_df.where(F.col("murex_trade_id").isNull()).fillna(
            {"reason": "no_trade_id"}
        )
        self._refused.append(rejected_df, batch_id)

        listings_df = batch_df.select(
            *EXPORT_COLUMNS, *LISTING_ORDER, F.lit(1).alias("times_listed")
        )
        combined_df = listings_df.unionByName(self.table.read(like=listings_df))
        latest_df = get_latest_statement_rows(
            combined_df, F.sum("times_listed").alias("total")
        )
        self.table.upsert(
            latest_df.withColumn("times_listed", F.col("total")).drop("total"), batch_id
        )

    def drain(self) -> Self:
        super().drain()
        self._refuse_empty_files()
        return self

    def quarantined(self) -> DataFrame:
        """Return unreadable or empty files and rows missing a trade ID, with their ``reason``."""
        self._refuse_empty_files()
        return self._refused.read()

    def _refuse_empty_files(self) -> None:
        """Quarantine each empty inbox file once, since the streaming source skips empty files."""
        empty_files_df = files_to_uploads(
            self.inbox.skipped_files().where("size_bytes = 0")
        ).drop("file_text")
        existing_df = self._refused.read().where("reason = 'empty'")
        new_df = empty_files_df.join(
            existing_df, empty_files_df.columns, "left_anti"
        ).withColumn("reason", F.lit("empty"))
        if not new_df.isEmpty():
            self._refused.append(new_df)
