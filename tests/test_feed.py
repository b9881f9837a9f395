import os
import time
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import edge_case_tables
from tests.brute_force import messages as expected
from tests.samples import START, envelope, raw_row, record, report
from tests.streams import SourceTable, crash, delete_last_commit
from tests.support import assert_rows, collect_rows
from tradeloom.cli import available_jobs
from tradeloom.operators import runs
from tradeloom.plans.messages import FORMER_VOCABULARY
from tradeloom.streaming.derived import (
    DerivedTableDefinition,
    DerivedTable,
    read_derived,
)
from tradeloom.streaming.feed import Feed
from tradeloom.streaming.feed_status import get_partition_status
from tradeloom.streaming.parse import IncrementalParse

LEGACY_REPORT = report("OLD", namespace=FORMER_VOCABULARY.namespace)


@pytest.fixture
def raw(spark, folder):
    return SourceTable(spark, folder, "trades_stream")


@pytest.fixture
def stored(spark, folder):
    return SourceTable(spark, folder, "stored_messages")


@pytest.fixture
def places(folder):
    return f"{folder}/messages", f"{folder}/progress"


def test_incremental_pipeline_matches_batch_result(spark, folder, dataset):
    topic = SourceTable(spark, folder, "topic_records")
    records = edge_case_tables()["topic_records"]
    for batch_index in range(2):
        feed = Feed(topic.add(records[batch_index::2]), f"{folder}/feed").drain()
        export = feed.export(f"{folder}/out")
    tables = dataset("awkward")
    assert_rows(export.read(), expected.topic_to_export(tables))
    assert_rows(feed.layer_counts(topic.table.read()), expected.layer_counts(tables))
    assert runs.compute_refresh_lag(feed.run_log.read()).dropna().count() == 2


def test_parse_reads_only_new_rows_and_idle_run_is_noop(raw, places):
    IncrementalParse(
        raw.add([raw_row(1, report("A")), raw_row(2, None)]), *places
    ).drain()
    job = IncrementalParse(raw.add([raw_row(3, report("B"))]), *places).drain()
    files_before = os.listdir(places[0])
    job.drain()
    assert os.listdir(places[0]) == files_before
    runs_df = runs.get_latest_runs_per_feed(runs.get_recent_runs(job.run_log.read()))
    assert_rows(runs_df.select("recency", "input_rows"), [(1, 1), (2, 2)])

    delete_last_commit(job)
    assert_rows(job.drain().table.read().select("row_id"), [(1,), (3,)])
    assert_rows(job.quarantined().select("row_id", "reason"), [(2, "null_payload")])


def test_strict_mode_fails_without_committing(raw, places):
    stream = raw.add([raw_row(1, report()), raw_row(2, report(uti=None))])
    job = IncrementalParse(stream, *places, strict=True)
    with pytest.raises(
        StreamingQueryException, match="raw row 2 was rejected: missing_field"
    ):
        job.drain()
    assert job.table.read().isEmpty() and job.quarantined().isEmpty()
    assert_rows(job.run_log.read().select("run_state"), [("FAILED",)])
    assert IncrementalParse(stream, *places).drain().table.read().count() == 1


def test_quarantine_replay_is_idempotent_after_crash(raw, places, monkeypatch):
    rows = [
        raw_row(1, report()),
        raw_row(2, LEGACY_REPORT),
        raw_row(3, LEGACY_REPORT[:-1]),
    ]
    job = IncrementalParse(raw.add(rows), *places).drain()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(job._released, "append", crash)
        job.replay(FORMER_VOCABULARY)
    for _ in range(2):
        job.replay(FORMER_VOCABULARY)
        assert_rows(job.table.read().select("row_id"), [(1,), (2,)])
    [(row_id, metadata, *content, reason, _)] = collect_rows(job.quarantined())
    assert ((row_id, tuple(metadata.values()), *content), reason) == (
        rows[2],
        "malformed",
    )


def test_definition_change_rebuilds_then_refreshes_incrementally(spark, stored, folder):
    path = f"{folder}/derived"
    definition = DerivedTableDefinition({"agent": "agent", "shout": "AGENT"}, ["agent"])
    DerivedTable(
        stored.add([(1, '{"agent":"a","AGENT":"A"}'), (2, '{"usi":"u"}')]), path
    ).refresh()
    assert_rows(
        read_derived(spark, path).select("stored_id", "usi"), [(1, None), (2, "u")]
    )

    rebuilt_df = DerivedTable(stored.table.stream(), path, definition).refresh()
    refreshed_df = DerivedTable(
        stored.add([(3, '{"agent":""}')]), path, definition
    ).refresh()
    assert set(rebuilt_df.inputFiles()) < set(refreshed_df.inputFiles())
    assert_rows(read_derived(spark, path), [(1, "a", "A"), (3, "", None)])


def test_redefining_running_table_does_not_break_readers(spark, stored, folder):
    path = f"{folder}/derived"
    old_job = DerivedTable(stored.add([(1, '{"agent":"a","usi":"u"}')]), path)
    assert_rows(read_derived(spark, path), [])
    old_job.refresh()
    old_query = old_job.start()

    new_job = DerivedTable(
        stored.table.stream(), path, DerivedTableDefinition({"agent": "agent"})
    )
    assert_rows(read_derived(spark, path).select("usi"), [("u",)])
    try:
        new_job.start()
        assert not old_query.isActive
        assert_rows(read_derived(spark, path), [(1, "a")])
    finally:
        new_job.stop()


def test_feed_is_queryable_via_sql_and_builtin_jobs(spark, folder):
    topic = SourceTable(spark, folder, "topic_records")
    feed_dir = f"{folder}/feed"
    feed = Feed(topic.table.stream(), feed_dir)
    assert_rows(get_partition_status(spark, feed_dir), [])

    topic.add(
        [
            record(1, envelope(report(), 60)),
            record(2, b"{"),
            record(5, envelope("<a/>", 90.5)),
        ]
    )
    feed.ingest.drain()
    sent_at = datetime.fromtimestamp(90, UTC)
    assert_rows(
        get_partition_status(spark, feed_dir), [(0, 2, 3, sent_at, 0, 0, None, 0)]
    )
    feed.drain()
    assert_rows(
        get_partition_status(spark, feed_dir),
        [(0, 2, 3, sent_at, 1, 1, START.isoformat(), 2)],
    )
    assert_rows(spark.sql("SELECT message:usi::string FROM feed_messages"), [("U-T1",)])

    expected_counts = {
        "latest_messages": 2,
        "offset_gaps": 1,
        "messages_newest_first": 1,
        "run_history": 1,
    }
    assert {
        name: available_jobs()[name](spark, feed_dir).count()
        for name in expected_counts
    } == expected_counts


def test_running_table_refreshes_automatically(stored, folder):
    job = DerivedTable(
        stored.add([(1, "{}")]), f"{folder}/derived", target_lag_seconds=0.5
    )
    job.start()
    stored.add([(2, "{}")])
    deadline = time.time() + 60
    while job.table.read().count() < 2 and time.time() < deadline:
        time.sleep(0.2)
    job.stop()
    assert job.table.read().count() == 2


def test_manual_refresh_does_not_wait_for_next_trigger(spark, stored, folder):
    job = DerivedTable(
        stored.add([(1, "{}")]), f"{folder}/derived", target_lag_seconds=86400
    )
    job.start()
    stored.add([(2, "{}")])
    try:
        assert job.refresh().count() == 2
        assert len(spark.streams.active) == 1
    finally:
        job.stop()
