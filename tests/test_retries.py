"""Test jobs whose tasks fail midway and are retried, as happens when an executor is lost."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.samples import envelope, record
from tests.streams import SourceTable
from tests.support import assert_rows
from tradeloom.operators.ordering import with_row_number
from tradeloom.operators.publishing import wrap_envelopes
from tradeloom.sources.stage import Stage
from tradeloom.sources.topics import FileTopics
from tradeloom.sources.workspace import stored_with_count
from tradeloom.sources.xml_files import XmlFolder
from tradeloom.streaming.ingest import TopicIngest

ROW_COUNT = 120


def with_flaky_tasks(df):
    """Return the same rows, failing each task's first attempt after it emits a batch."""

    def fail_once(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of a task")

    return df.mapInArrow(fail_once, df.schema)


@pytest.fixture
def numbers(scattered):
    return with_flaky_tasks(scattered.range(ROW_COUNT, numPartitions=3))


def test_ingest_writes_each_record_exactly_once(scattered, folder):
    records = [
        record(offset % ROW_COUNT, envelope("<a/>")) for offset in range(ROW_COUNT + 9)
    ]
    stream = with_flaky_tasks(
        SourceTable(scattered, folder, "topic_records").add(records)
    )
    raw_df = (
        TopicIngest(stream, f"{folder}/raw", f"{folder}/progress").drain().table.read()
    )
    assert_rows(
        raw_df.select("record_metadata.record_offset"), [(n,) for n in range(ROW_COUNT)]
    )


def test_published_offsets_are_unique_per_partition(spark, numbers, folder):
    topics = FileTopics(spark, folder)
    payloads = numbers.selectExpr("string(id) AS trade_msg", "id AS msg_timestamp")
    topics.publish(wrap_envelopes(payloads))
    distinct = F.count_distinct("partition_id", "record_offset"), F.count_distinct(
        "record_value"
    )
    assert_rows(topics.read().agg(F.count("*"), *distinct), [(ROW_COUNT,) * 3])


def test_row_numbers_and_counts_are_exact(numbers):
    assert_rows(
        with_row_number(numbers, ["id"], "place"),
        [(n, n + 1) for n in range(ROW_COUNT)],
    )
    assert stored_with_count(numbers, F.count("*"))[1] == ROW_COUNT


def test_output_files_contain_each_row_exactly_once(spark, numbers, folder):
    export = XmlFolder(spark, f"{folder}/xml", ["id"])
    stage = Stage(spark, f"{folder}/stage")
    export.replace(numbers)
    stage.put(numbers.selectExpr("string(id) AS file_name", "'text' AS content"))
    for names in (export.read(), stage.read().select("file_name")):
        assert_rows(names, [(str(n),) for n in range(ROW_COUNT)])
