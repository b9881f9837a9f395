"""Named tables in the session's catalog, for analysts who work in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.sources.folders import Folder


def create_or_replace(df: DataFrame, table_name: str, path: str) -> DataFrame:
    """Save ``df`` at ``path`` as the table ``table_name``, overwriting any existing data."""
    location = Folder(df.sparkSession, path).replaceable()
    df.write.saveAsTable(table_name, format="parquet", mode="overwrite", path=location)
    return df.sparkSession.table(table_name)


def create_empty(
    spark: SparkSession, table_name: str, path: str, schema: str
) -> DataFrame:
    """Create or replace ``table_name`` as an empty table."""
    return create_or_replace(
        spark.createDataFrame([], schema).limit(0), table_name, path
    )


def insert(df: DataFrame, table_name: str) -> DataFrame:
    """Append ``df`` to the table ``table_name``, matching columns by name."""
    spark = df.sparkSession
    df.select(*spark.table(table_name).columns).write.insertInto(table_name)
    return spark.table(table_name)
