"""Export of the trade table to XML files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.text import null_if_empty
from tradeloom.sources.tables import replace_table
from tradeloom.sources.xml_files import XmlFolder

# Exported columns, in output order. The clearing broker is excluded.
EXPORT_COLUMNS = (
    "murex_trade_id",
    "clearingdco",
    "party1",
    "party2",
    "tradesource",
    "trade_date",
    "usi",
    "usinamespace",
)
EXPORT_NAME = "trades"
BROKER_EXPORT_NAME = "trades_by_broker"
MANIFEST_NAME = "_manifest"


def get_export_folder(
    spark: SparkSession, location: str, as_attributes: bool = False
) -> XmlFolder:
    """Return the export folder under ``location``, for listing or querying."""
    return XmlFolder(spark, f"{location}/{EXPORT_NAME}", EXPORT_COLUMNS, as_attributes)


def export_trades(trades: DataFrame, location: str, as_attributes: bool = False) -> str:
    """Export the trade table to ``location``, replacing the previous export. Returns ``Done``."""
    get_export_folder(trades.sparkSession, location, as_attributes).replace(trades)
    return "Done"


def _safe_folder_name(broker: Column) -> Column:
    """Build a readable folder name that is safe on any file system and unique per broker."""
    slug = F.left(F.regexp_replace(broker, "[^A-Za-z0-9]+", "-"), F.lit(32))
    digest = F.left(F.sha2(broker, 256), F.lit(32))
    return F.coalesce(F.concat(slug, F.lit("-"), digest), F.lit("none"))


def export_by_broker(
    trades: DataFrame, location: str, rows_per_file: int = 1000
) -> DataFrame:
    """Export trades as XML files partitioned by clearing broker, replacing the previous export.

    Writes and returns the manifest: each ``broker``, its ``folder``, and statistics computed
    from the written files. Trades without a broker share one folder.
    """
    path = f"{location}/{BROKER_EXPORT_NAME}"
    export_folder = XmlFolder(
        trades.sparkSession, path, EXPORT_COLUMNS, folder_column="broker_key"
    )
    broker = null_if_empty(F.col("clearingbroker1"))
    keyed_trades = trades.withColumns(
        {"broker": broker, "broker_key": _safe_folder_name(broker)}
    )
    # Rebalancing gives a small broker one file and spreads a large one over many tasks.
    export_folder.replace(keyed_trades.hint("rebalance", "broker_key"), rows_per_file)

    broker_stats = (
        export_folder.read(path_column="file")
        .groupBy("broker_key")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("murex_trade_id").alias("trade_count"),
            F.min("trade_date").alias("first_trade_date"),
            F.max("trade_date").alias("last_trade_date"),
            F.count_distinct("file").alias("file_count"),
        )
    )
    folders = keyed_trades.select(
        "broker_key",
        "broker",
        F.concat(F.lit("broker_key="), "broker_key").alias("folder"),
    )
    manifest = folders.distinct().join(broker_stats, "broker_key").drop("broker_key")
    return replace_table(manifest, f"{path}/{MANIFEST_NAME}/brokers")
