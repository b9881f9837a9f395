import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, write
from tests.support import sample_folder
from tradeloom.llm.jobs import read_table


@pytest.fixture
def frame(spark, tmp_path_factory):
    """Return a factory for Parquet-backed DataFrames with extra columns to test name collisions."""

    def create_df(rows, schema=DOCUMENT_SCHEMA):
        folder = write(tmp_path_factory.mktemp("table"), "rows", rows, schema)
        return read_table(spark, folder, "rows")

    return create_df


@pytest.fixture(scope="session")
def sample():
    """Return a loader that provides a sample dataset's folder and the rows of one of its tables."""

    def load(dataset, name="documents"):
        folder = sample_folder(dataset)
        rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        return folder, [tuple(row.values()) for row in rows]

    return load
