"""Derived tables that are incrementally refreshed from the message table."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradeloom.functions.times import MINUTE
from tradeloom.operators.messages import TRADE_COLUMNS, with_message_values
from tradeloom.operators.runs import REFRESH_TASK
from tradeloom.sources.folders import Folder
from tradeloom.streaming.job import AppendJob, RunLog

# Stores a generation's schema. The generation becomes visible to readers once this file exists.
_SCHEMA_FILE = "schema.ddl"


@dataclass(frozen=True)
class DerivedTableDefinition:
    """Maps output columns to message keys and lists the columns that must be non-null."""

    columns: Mapping[str, str] = field(default_factory=lambda: dict(TRADE_COLUMNS))
    required: Sequence[str] = ()

    def apply(self, messages: DataFrame) -> DataFrame:
        """Build the derived rows. Columns other than ``message``, such as its ID, pass through."""
        df = with_message_values(messages, self.columns).drop("message")
        return df.dropna(subset=list(self.required)) if self.required else df

    def fingerprint(self) -> str:
        """Return a short hash of the definition for change detection."""
        return hashlib.sha256(json.dumps(asdict(self)).encode()).hexdigest()[:16]


class DerivedTable(AppendJob):
    """Maintains a derived table incrementally, reading only new messages on each refresh.

    ``start`` triggers at half the target lag, which leaves the other half for the refresh itself.
    ``refresh`` updates the table on demand.

    Data and checkpoints share a generation directory. Changing the definition creates a new
    generation, so the table is rebuilt from all messages and never resumes from the old checkpoint.
    Readers use the old generation until the new one has caught up; then the session's query for the
    old one is stopped. Its directory is left for the table's owner to expire.
    """

    name = REFRESH_TASK

    def __init__(
        self,
        messages: DataFrame,
        path: str,
        definition: DerivedTableDefinition | None = None,
        target_lag_seconds: float = MINUTE,
        run_log: RunLog | None = None,
    ):
        definition = definition or DerivedTableDefinition()
        self.folder = Folder(messages.sparkSession, path)
        self.generation = Folder(
            messages.sparkSession, _resolve_generation_path(self.folder, definition)
        )
        paths = self.generation / "rows", self.generation / "progress"
        super().__init__(
            definition.apply(messages), *paths, target_lag_seconds / 2, run_log
        )
        if len(self.folder.names()) == 1:
            self._publish()

    def start(self, interval_seconds: float | None = None) -> StreamingQuery:
        if not self.generation.holds(_SCHEMA_FILE):
            self.drain()
        return super().start(interval_seconds)

    def drain(self) -> Self:
        super().drain()
        self._publish()
        return self

    def refresh(self) -> DataFrame:
        """Process all pending messages and return the updated table."""
        return self.drain().table.read()

    def _publish(self) -> None:
        """Switch readers to this generation, and stop the queries of earlier ones."""
        if self.generation.holds(_SCHEMA_FILE):
            return
        self.generation.write_text(_SCHEMA_FILE, self.table.schema)
        for query in self.spark.streams.active:
            if (query.name or "").startswith(f"{self.name} ({self.folder.path}/"):
                query.stop()


def _resolve_generation_path(folder: Folder, definition: DerivedTableDefinition) -> str:
    """Return the latest generation's path if it matches ``definition``, otherwise a new one."""
    latest = max(folder.names(), default="0-")
    version, fingerprint = latest.split("-")
    if fingerprint == definition.fingerprint():
        return folder / latest
    return folder / f"{int(version) + 1:06d}-{definition.fingerprint()}"


def read_derived(spark: SparkSession, path: str) -> DataFrame:
    """Read a derived table's latest published generation without running its job."""
    folder = Folder(spark, path)
    for name in reversed(folder.names()):
        if folder.holds(f"{name}/{_SCHEMA_FILE}"):
            reader = spark.read.schema(folder.read_text(f"{name}/{_SCHEMA_FILE}"))
            return reader.parquet(folder / f"{name}/rows", recursiveFileLookup=True)
    raise FileNotFoundError(f"{path} holds no derived table")
