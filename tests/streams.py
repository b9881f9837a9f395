"""Helpers for feeding batches to streaming jobs and simulating restarts and crashes."""

import pathlib

from tests.samples import make_df
from tradeloom.sources.dataset import TABLE_SCHEMAS
from tradeloom.sources.tables import AppendTable


class SourceTable:
    """An append-only streaming source for tests, using one of the dataset's table schemas."""

    def __init__(self, spark, folder, table_name):
        self.table = AppendTable(spark, f"{folder}/arrivals", TABLE_SCHEMAS[table_name])

    def add(self, rows):
        """Append the rows and return a streaming DataFrame for a newly started job."""
        self.table.append(
            make_df(self.table.spark, rows, self.table.schema).coalesce(2)
        )
        return self.table.stream()


def delete_last_commit(job):
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    commits_dir = pathlib.Path(job.progress, job.source_folder, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def crash(*_arguments, **_options):
    raise OSError("made-up crash")
