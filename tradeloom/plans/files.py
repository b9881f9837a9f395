"""Jobs that export trades to XML files and ingest XML statements from other firms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators import export, statements
from tradeloom.operators.export import EXPORT_COLUMNS
from tradeloom.operators.messages import TRADE_COLUMNS
from tradeloom.operators.reports import current_reports
from tradeloom.plans.messages import extract_stored_trades
from tradeloom.sources.dataset import Dataset
from tradeloom.sources.stage import Stage
from tradeloom.sources.tables import replace_table
from tradeloom.sources.workspace import materialize, new_temp_path
from tradeloom.sources.xml_files import XmlFolder
from tradeloom.streaming.statements import StatementUpsert
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def _write_export(spark: SparkSession, data_dir: str, as_attributes: bool) -> XmlFolder:
    export_path = new_temp_path(spark, "export")
    export.export_trades(
        extract_stored_trades(spark, data_dir), export_path, as_attributes
    )
    return export.get_export_folder(spark, export_path, as_attributes)


def export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the stored messages onto the export schema without writing any files."""
    trades_df = extract_stored_trades(spark, data_dir)
    return trades_df.select(
        *[F.col(name).alias(name.upper()) for name in EXPORT_COLUMNS]
    )


def export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trades as XML files, save the file listing, and query the files in place."""
    export_folder = _write_export(spark, data_dir, as_attributes=False)
    replace_table(export_folder.files(), new_temp_path(spark, "export-listing"))
    return export_folder.read()


def xml_export_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trades as XML files with one attribute per column, and read them back."""
    return _write_export(spark, data_dir, as_attributes=True).read()


def xml_export_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trade columns, including IDs, as XML elements, and read the files back."""
    export_folder = XmlFolder(
        spark, new_temp_path(spark, "export"), ["stored_id", *TRADE_COLUMNS]
    )
    export_folder.replace(extract_stored_trades(spark, data_dir))
    return export_folder.read()


def republished_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an attribute-based export with an element-based one, and read it back."""
    export_path = new_temp_path(spark, "export")
    trades_df = extract_stored_trades(spark, data_dir)
    export.export_trades(trades_df, export_path, as_attributes=True)
    export.export_trades(trades_df, export_path)
    return export.get_export_folder(spark, export_path).read()


def export_by_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trades to one directory per clearing broker, and return the manifest."""
    export_path = new_temp_path(spark, "export")
    return export.export_by_broker(
        extract_stored_trades(spark, data_dir), export_path
    ).drop("folder")


def stage_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest upload for each file name to a stage, and list the staged files."""
    work_dir = new_temp_path(spark, "uploads")
    stage = Stage(spark, f"{work_dir}/stage")
    rejected_df = statements.publish_uploads(
        Dataset(spark, data_dir).table("staged_files"), stage
    )
    replace_table(rejected_df, f"{work_dir}/refused")
    return stage.read().select(
        "file_name", "size_bytes", F.md5("content").alias("content_md5")
    )


def _populate_inbox(spark: SparkSession, data_dir: str) -> Stage:
    inbox = Stage(spark, new_temp_path(spark, "inbox"))
    statements.deliver_uploads(Dataset(spark, data_dir).table("staged_files"), inbox)
    return inbox


def xml_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write uploads to an inbox and query them in place, saving a list of unreadable files."""
    uploads_df = statements.files_to_uploads(_populate_inbox(spark, data_dir).read())
    statements_df = materialize(statements.parse_statement_rows(uploads_df))
    unreadable_df = statements_df.select("file_id", "file_name", "reason").dropna(
        subset="reason"
    )
    replace_table(unreadable_df, new_temp_path(spark, "unreadable"))
    return statements_df.where(F.col("reason").isNull()).select(
        "file_id", "row_position", *EXPORT_COLUMNS
    )


def stream_staged_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream statements from an inbox directory, upserting the latest row for each trade."""
    work_dir = new_temp_path(spark, "statements")
    job = StatementUpsert(
        _populate_inbox(spark, data_dir), f"{work_dir}/table", f"{work_dir}/progress"
    )
    latest_df = job.drain().table.read()
    return latest_df.select(
        "murex_trade_id", "file_id", "party1", "party2", "usi", "times_listed"
    )


def staged_reconcile(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Reconcile uploaded statements against each trade's current report, listing differences."""
    dataset = Dataset(spark, data_dir)
    statements_df = statements.parse_statement_rows(dataset.table("staged_files"))
    trades_df = current_reports(
        dataset.documents(), statements.RECONCILED_COLUMNS.values(), vocabulary
    )
    return statements.reconcile(statements_df, trades_df)
