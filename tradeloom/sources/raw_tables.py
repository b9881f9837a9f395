"""The raw landing table for a topic, with a quarantine table and schema evolution."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.strict_json import restore_text
from tradeloom.functions.variants import type_at, number_at
from tradeloom.sources import schemas
from tradeloom.sources.tables import AppendTable

QUARANTINE_SCHEMA = (
    f"record_metadata {schemas.RECORD_METADATA},"
    " record_key binary, record_value binary, reason string"
)


def column_name(key: str) -> str:
    """Return a unique column name for an envelope key, even if keys differ only in case."""
    sanitized_key = re.sub("[^a-z0-9]+", "_", key.lower())[:40]
    if sanitized_key == key:
        return f"key_{sanitized_key}"
    return f"key_{sanitized_key}__{hashlib.sha256(key.encode()).hexdigest()[:16]}"


class RawTable(AppendTable):
    """A table of ingested records. Records with an unparseable envelope go to ``quarantine``.

    The schema can evolve to include any extra top-level envelope key. Added columns are variants,
    so a key can change type without data loss. Files are never rewritten: added columns are null
    for older rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.RAW)
        self.quarantine = AppendTable(spark, f"{path}_quarantine", QUARANTINE_SCHEMA)

    @property
    def _keys(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.folder.path}_keys", "envelope_key string"
        )

    def is_new(self) -> bool:
        """Return True if no record has been stored or quarantined yet."""
        return not (self.folder.names() or self.quarantine.folder.names())

    def provenance(self, *added_columns: str) -> DataFrame:
        """Return the metadata and ``added_columns`` (DDL) of stored and quarantined records."""
        column_names = [column.split()[0] for column in added_columns]
        stored_df, quarantined_df = (
            table.read(*added_columns).select("record_metadata.*", *column_names)
            for table in (self, self.quarantine)
        )
        return stored_df.union(quarantined_df).dropna(
            subset=list(schemas.RECORD_POSITION_KEY)
        )

    def added_keys(self) -> list[str]:
        """Return the sorted envelope keys registered as columns."""
        return sorted({row.envelope_key for row in self._keys.read().collect()})

    def add_keys(self, keys: Iterable[str]) -> None:
        """Register envelope keys as columns, skipping those already registered."""
        if new_keys := sorted(set(keys).difference(self.added_keys())):
            self._keys.append(
                self.spark.createDataFrame(
                    pa.table({"envelope_key": new_keys})
                ).coalesce(1)
            )

    def read_widened(self) -> DataFrame:
        """Read the table with its evolved schema, including all added columns."""
        return self.read(*[f"{column_name(key)} variant" for key in self.added_keys()])

    def read_with_extras(self) -> DataFrame:
        """Read the table with non-null added columns in an ``extras`` map, by envelope key."""
        keys = self.added_keys()
        values = F.array(*map(column_name, keys)).cast("array<variant>")
        values_by_key = F.map_from_arrays(F.lit(keys).cast("array<string>"), values)
        extras = F.map_filter(values_by_key, lambda _, value: type_at(value) != "null")
        df = self.read(*[f"{column_name(key)} variant" for key in keys])
        return df.withColumn("extras", extras).drop(*map(column_name, keys))

    def added_cells(self) -> DataFrame:
        """Unpivot non-null added columns to one row per record and key, as a number or text."""
        value = F.col("value")
        exploded_extras = F.explode("extras").alias("envelope_key", "value")
        return (
            self.read_with_extras()
            .select("record_metadata.*", exploded_extras)
            .select(
                "partition_id",
                "record_offset",
                "envelope_key",
                number_at(value).alias("number_value"),
                F.when(type_at(value) != "number", restore_text(value)).alias(
                    "text_value"
                ),
            )
        )
