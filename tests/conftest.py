import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward import edge_case_tables, write_dataset
from tests.brute_force.data import Tables
from tests.support import sample_folder
from tradeloom.session import build_session, tuned


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help="run the jobs on 'awkward', 'empty' or a folder in TEST_DATA_DIR (may be repeated)",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("dataset", None) or ["awkward"]
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # Use a large, fractional-hour UTC offset to check that results are time zone independent.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def dataset(spark, tmp_path_factory):
    """Return a function that loads and caches a dataset's ``Tables`` by name."""
    cache = {}

    def load(name):
        if name in cache:
            return cache[name]
        if name in ("awkward", "empty"):
            rows_by_table = edge_case_tables() if name == "awkward" else {}
            folder = write_dataset(tmp_path_factory.mktemp(name), rows_by_table)
        else:
            folder = sample_folder(name)
        return cache.setdefault(name, Tables(folder))

    return load


@pytest.fixture(scope="session")
def tables(request, dataset):
    return dataset(request.param)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def scattered(spark):
    """Simulate large inputs with multiple tasks, small Arrow batches and no auto broadcast."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
        "spark.sql.shuffle.partitions": "5",
    }
    with tuned(spark, settings):
        yield spark


@pytest.fixture
def write_plans(spark, monkeypatch):
    """Capture a partitioned insert's query plan under the config active at each Parquet write."""
    spark.sql(
        "CREATE TABLE IF NOT EXISTS parted (a long, b long) USING parquet PARTITIONED BY (b)"
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        plans.extend(
            spark.sql("EXPLAIN INSERT INTO parted SELECT id, -id FROM range(9)").first()
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans
