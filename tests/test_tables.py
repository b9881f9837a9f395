import os

import pytest
from pyspark.sql import functions as F

from tests.samples import make_df, make_raw_df
from tests.support import assert_rows
from tradeloom.operators.documents import write_snapshot
from tradeloom.session import tuned
from tradeloom.sources import catalog, workspace
from tradeloom.sources.tables import AppendTable, KeyedTable, replace_table
from tradeloom.sources.xml_files import XmlFolder

SCHEMA = "key string, value int"


def with_failing_column(df):
    return df.withColumn("value", F.raise_error("made-up failure").cast("int"))


def test_append_is_idempotent_per_batch(spark, folder):
    table = AppendTable(spark, folder, SCHEMA)
    assert_rows(table.read(), [])
    for batch_id in ("first", "first", "second"):
        table.append(make_df(spark, [(batch_id, 1)], SCHEMA), batch_id)
    assert_rows(table.read(), [("first", 1), ("second", 1)])


def test_read_ignores_failed_and_uncommitted_batches(spark, folder):
    table = AppendTable(spark, folder, SCHEMA)
    df = make_df(spark, [("a", 1)], SCHEMA)
    with pytest.raises(Exception, match="made-up failure"):
        table.append(with_failing_column(df), "batch")
    assert os.listdir(folder) == []
    df.write.parquet(f"{folder}/_draft-left-by-a-crash")
    assert_rows(table.read(), [])


def test_upsert_updates_deletes_and_is_idempotent(spark, folder):
    table = KeyedTable(spark, folder, SCHEMA, ["key"])
    assert_rows(table.read(), [])
    table.upsert(make_df(spark, [("a", 1), ("b", 1), (None, 1)], SCHEMA), "first")
    changes = make_df(spark, [("b", 0), (None, 2), ("c", None)], SCHEMA)
    table.upsert(changes, "second", delete_if=F.col("value") == 0)
    table.upsert(make_df(spark, [("a", 99)], SCHEMA), "second")
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(with_failing_column(changes), "third")
    assert_rows(table.read(), [("a", 1), (None, 2), ("c", None)])
    assert_rows(table.read(like=changes), [(None, 2), ("c", None)])


def test_compaction_preserves_rows_and_removes_only_its_own_directories(spark, folder):
    earlier, table = (
        KeyedTable(spark, folder, SCHEMA, ["key"], 2, buckets=1) for _ in range(2)
    )
    earlier.upsert(make_df(spark, [("old", 0)], SCHEMA), "earlier")
    for value in range(7):
        table.upsert(
            make_df(spark, [(f"k{value % 3}", value)], SCHEMA), f"batch{value}"
        )
    assert_rows(table.read(), [("old", 0), ("k0", 6), ("k1", 4), ("k2", 5)])
    names = [name.split("-")[-1] for name in os.listdir(folder)]
    assert "earlier" in names and "batch0" not in names
    assert table.superseded()[0].endswith("earlier")


def test_single_key_batch_reads_and_compacts_only_its_bucket(spark, folder):
    table = KeyedTable(spark, folder, SCHEMA, ["key"], fold_after=2)
    table.upsert(spark.range(1000).selectExpr("string(id) AS key", "0 AS value"))
    single_key_df = make_df(spark, [("7", 1)], SCHEMA)
    assert len(table.read(like=single_key_df).inputFiles()) * 16 == len(
        table.read().inputFiles()
    )

    for _ in range(3):
        table.upsert(single_key_df)
    [base_dir] = [name for name in os.listdir(folder) if name.endswith("-base")]
    assert 0 < spark.read.parquet(f"{folder}/{base_dir}").count() < 100
    assert_rows(table.read().groupBy("value").count(), [(0, 999), (1, 1)])
    with pytest.raises(ValueError, match="does not have 8 buckets"):
        KeyedTable(spark, folder, SCHEMA, ["key"], buckets=8).read()


def test_replace_table_overwrites_only_previous_output(spark, tmp_path, folder):
    (tmp_path / "notes.txt").write_text("not a table")
    (tmp_path / "_SUCCESS").touch()
    with pytest.raises(FileExistsError, match="notes.txt"):
        replace_table(spark.range(1), folder)
    replace_table(spark.range(5), f"{folder}/table")
    assert_rows(replace_table(spark.range(1), f"{folder}/table"), [(0,)])


def test_failed_overwrite_preserves_previous_output(spark, folder):
    export = XmlFolder(spark, f"{folder}/export", ["trade_msg"])
    raw_df = make_raw_df(spark, "<a/>")
    failing_df = raw_df.withColumn(
        "trade_msg", F.raise_error("made-up failure").cast("string")
    )
    for write in (
        lambda df: replace_table(df, f"{folder}/table"),
        lambda df: write_snapshot(df, f"{folder}/snapshot").documents,
        lambda df: export.replace(df) or export.read(),
    ):
        previous_df = write(raw_df)
        with pytest.raises(Exception, match="made-up failure"):
            write(failing_df)
        assert len(previous_df.collect()) == 1
    assert sorted(os.listdir(folder)) == ["export", "snapshot", "table"]


def test_catalog_replaces_tables_and_inserts_by_column_name(spark, folder):
    catalog.create_or_replace(
        make_df(spark, [("old", 0)], SCHEMA), "replaced_table", folder
    )
    catalog.create_empty(spark, "replaced_table", folder, SCHEMA)
    df = catalog.insert(
        make_df(spark, [(1, "new")], "value int, key string"), "replaced_table"
    )
    assert_rows(df, [("new", 1)])


def test_working_tables_are_written_to_checkpoint_dir(spark):
    files = workspace.stored(spark.range(3)).inputFiles()
    checkpoint_dir = workspace.get_checkpoint_dir(spark).removeprefix("file:")
    assert files and all(checkpoint_dir in file for file in files)


def test_drop_working_table_ignores_derived_and_unrelated_dataframes(spark, folder):
    working = workspace.stored(spark.range(3))
    other = replace_table(spark.range(3), f"{folder}/t")
    paths = [
        table.inputFiles()[0].removeprefix("file://") for table in (working, other)
    ]
    for table in (working.select("id"), other):
        workspace.drop_working_table(table)
    assert list(map(os.path.exists, paths)) == [True, True]
    workspace.drop_working_table(working)
    assert list(map(os.path.exists, paths)) == [False, True]


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "made.up.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_checkpoint_dir(spark)


def test_session_config_is_restored_after_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "3",
    }
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), tuned(spark, overrides):
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
