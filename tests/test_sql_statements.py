"""Compare jobs that have an equivalent SQL statement against DuckDB on the sample data."""

import duckdb
import pyarrow as pa
import pytest

from tests.support import assert_rows
from tradeloom.cli import available_jobs
from tradeloom.plans.sql import build_statement, list_statement_names
from tradeloom.sources.dataset import TABLE_SCHEMAS


def run_in_duckdb(query, data_dir):
    """Run a query in DuckDB and return its column names and rows, with timestamps in UTC."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = pa.table(connection.sql(query))
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in result.columns
    ]
    return result.column_names, zip(*[column.to_pylist() for column in columns])


@pytest.mark.parametrize("name", list_statement_names())
def test_job_matches_sql_statement(spark, dataset, name):
    data_dir = dataset("sf0.01").folder
    expected_columns, expected_rows = run_in_duckdb(build_statement(name), data_dir)
    result = available_jobs()[name](spark, data_dir)
    assert result.columns == expected_columns
    assert_rows(result, expected_rows)
