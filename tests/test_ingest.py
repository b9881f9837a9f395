import os
import pathlib
import random
import time
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward import edge_case_tables
from tests.brute_force import ingest as expected
from tests.samples import START, time_at, envelope, make_df, record, report
from tests.streams import SourceTable, crash, delete_last_commit
from tests.support import assert_rows, assert_schema, collect_rows
from tradeloom.operators import envelopes, publishing
from tradeloom.plans.ingest import flatten_record_metadata
from tradeloom.sources import schemas, topics
from tradeloom.sources.raw_tables import column_name
from tradeloom.sources.topics import FileTopics, FlushPolicy
from tradeloom.streaming.backfill import (
    backfill_and_go_live,
    publish_backfill_then_live,
)
from tradeloom.streaming.feed import Feed
from tradeloom.streaming.ingest import BatchedIngest, TopicIngest, TopicRouter


@pytest.fixture
def topic(spark, folder):
    return SourceTable(spark, folder, "topic_records")


@pytest.fixture
def places(folder):
    return f"{folder}/raw", f"{folder}/progress"


def valid_records(*offsets, **options):
    return [
        record(offset, envelope(f"<n>{offset}</n>"), **options) for offset in offsets
    ]


def collect_offsets(df):
    return sorted(
        offset for (offset,) in collect_rows(df.select("record_metadata.record_offset"))
    )


def test_ingest_is_exactly_once_across_restarts_and_batch_replay(
    topic, places, dataset
):
    records = edge_case_tables()["topic_records"]
    for batch_index in range(3):
        job = TopicIngest(topic.add(records[batch_index::3]), *places).drain()
    delete_last_commit(job)
    job = TopicIngest(topic.table.stream(), *places).drain()

    tables = dataset("awkward")
    assert_rows(
        flatten_record_metadata(job.table.read()), expected.topic_ingest(tables)
    )
    expected_rejects = [
        (r.record_key, r.record_value, r.fault) for r in tables.records if r.fault
    ]
    assert_rows(job.table.quarantine.read().drop("record_metadata"), expected_rejects)


def test_crash_before_saving_offsets_creates_no_duplicates(topic, places):
    job = TopicIngest(topic.add(valid_records(1, 2)), *places)
    job.landed.upsert = crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.drain()
    job = TopicIngest(topic.add(valid_records(2, 3)), *places).drain()
    assert collect_offsets(job.table.read()) == [1, 2, 3]


def test_catch_up_after_checkpoint_loss_appends_only_missing_records(topic, folder):
    table_path = f"{folder}/raw"
    TopicIngest(
        topic.add([*valid_records(1, 5), record(6, b"{")]), table_path, f"{folder}/lost"
    ).drain()
    topic.add(valid_records(3, 7))
    for attempt, counts in (("second", (2, 2, 1, 4)), ("third", (4, 0, 1, 4))):
        job = TopicIngest(topic.table.stream(), table_path, f"{folder}/{attempt}")
        assert_rows(job.catch_up(topic.table.read()), [(0, *counts, 8)])
    assert collect_offsets(job.table.quarantine.read()) == [6]


def test_parses_25_mb_payload_without_truncation(spark):
    records_df = make_df(
        spark, [record(1, envelope("x" * 25_000_000))], schemas.TOPIC_RECORDS
    )
    raw_df = envelopes.parse_envelopes(records_df).select(*envelopes.raw_columns())
    assert_rows(raw_df.select(F.length("trade_msg")), [(25_000_000,)])


def test_router_backfills_newly_mapped_topic(topic, places):
    records = (
        valid_records(1, topic="a")
        + valid_records(1, topic="b")
        + valid_records(1, topic="A")
    )
    TopicRouter(topic.add(records), {"a": "first"}, *places).drain()
    stream = topic.add(valid_records(1, 2, topic="a"))
    ingested_df = (
        TopicRouter(stream, {"a": "first", "b": "second"}, *places).drain().read()
    )
    offsets_df = ingested_df.select("target_table", "record_metadata.record_offset")
    assert_rows(offsets_df, [("first", 1), ("first", 2), ("second", 1)])
    with pytest.raises(ValueError, match="table of its own"):
        TopicRouter(stream, {"a": "same", "b": "same"}, *places)


@pytest.mark.parametrize(
    "flush", [FlushPolicy(max_records=10), FlushPolicy(max_bytes=20)]
)
def test_flush_policy_limits_file_size(spark, topic, places, flush):
    records = [record(offset, b"{}") for offset in range(25)]
    topic.table.append(make_df(spark, records, schemas.TOPIC_RECORDS).coalesce(1))
    job = TopicIngest(topic.table.stream(), *places, flush=flush)
    rows_per_file_df = (
        job.drain().table.read().groupBy("_metadata.file_path").count().select("count")
    )
    assert_rows(rows_per_file_df, [(10,), (10,), (5,)])


def test_flush_batches_match_sequential_buffer(scattered, topic, places):
    rng, seconds, records = random.Random(5), 0, []
    for offset in range(900):
        seconds += rng.choice([0, 0, 0, 0.5, 1, 4, 10, -3])
        value = rng.choice(
            [None, b"{", *[envelope("x" * n) for n in (0, 0, 0, 0, 300, 1100)]]
        )
        records.append(
            (
                2 * offset,
                "trades_stream",
                offset % 9 // 7,
                None,
                value,
                time_at(seconds),
            )
        )
    flush = FlushPolicy(max_records=5, max_bytes=1000)
    job = BatchedIngest(topic.add(records + records[::7]), *places, flush=flush).drain()

    columns = topic.table.read().columns
    deliveries = [SimpleNamespace(**dict(zip(columns, row))) for row in records]
    expected_flushes = list(expected.flushes(deliveries, max_records=5, max_bytes=1000))
    assert {row[-1] for row in expected_flushes} >= {"count", "bytes", "time"}
    assert_rows(job.flushes(), expected_flushes)


def test_schema_evolution_adds_column_for_each_new_key(topic, places):
    extra_fields = {f"extra{n}": n for n in range(510)}
    for offset, fields in enumerate(
        [{}, {"desk": 1}, {"desk": "one", "Desk": True, **extra_fields}]
    ):
        stream = topic.add([record(offset, envelope("<a/>", **fields))])
        table = TopicIngest(stream, *places, schematize=True).drain().table
    assert table.added_keys() == sorted(["Desk", "desk", *extra_fields])
    widened_df = table.read_widened()
    assert len(widened_df.columns) == 4 + 512
    added_columns = [F.to_json(column_name(key)) for key in ("Desk", "desk")]
    assert_rows(
        widened_df.select(*added_columns),
        [(None, None), (None, "1"), ("true", '"one"')],
    )
    expected_cells = [
        (1, "desk", 1.0, None),
        (2, "desk", None, "one"),
        (2, "Desk", None, "true"),
    ]
    expected_cells += [(2, key, value, None) for key, value in extra_fields.items()]
    assert_rows(table.added_cells().drop("partition_id"), expected_cells)


@pytest.mark.parametrize("depth", [998, 1100, 100_000])
def test_ingests_deeply_nested_and_long_values_intact(topic, places, depth):
    nested_json = "[" * depth + '1.5,{"a":"b:\\"c"}' + "]" * depth
    values = [
        f'{{"trade_msg":"old", "deep": {nested_json}, "trade_msg" : "[1]", "timestamp":1.5,"no":null}}',
        f'{{"trade_msg":"<a/>","timestamp":2,"long":0.{"5" * 1100}}}',
        f'{{"trade_msg":{nested_json},"timestamp":"3"}}',
        nested_json,
        f'{{"deep":{nested_json[:-1]}}}',
        f'{{"deep":{nested_json}}} junk',
        f'{nested_json},"other":1',
    ]
    stream = topic.add(
        [record(offset, value.encode()) for offset, value in enumerate(values)]
    )
    table = TopicIngest(stream, *places, schematize=True).drain().table
    ingested_df = table.read().select("trade_msg", "msg_timestamp")
    assert_rows(ingested_df, [("[1]", 1.5), ("<a/>", 2.0), (None, None)])
    assert_rows(
        table.added_cells(),
        [(0, 0, "deep", None, nested_json), (0, 1, "long", 5 / 9, None)],
    )
    quarantined_df = table.quarantine.read().select(
        "record_metadata.record_offset", "reason"
    )
    assert_rows(
        quarantined_df,
        [(3, "not_object"), (4, "not_json"), (5, "not_json"), (6, "not_json")],
    )


def test_files_with_old_modification_times_are_ingested_and_parsed(topic, folder):
    def backdate_new_files(table, existing_files):
        for path in (
            set(pathlib.Path(table.folder.path).rglob("*.parquet")) - existing_files
        ):
            os.utime(path, (time.time() - 30 * 86400,) * 2)

    for offset in range(3):
        existing_files = set(pathlib.Path(folder).rglob("*.parquet"))
        feed = Feed(topic.add([record(offset, envelope(report()))]), f"{folder}/feed")
        for source, layer in zip((topic, *feed.layers), feed.layers):
            if offset == 1:
                backdate_new_files(source.table, existing_files)
            layer.drain()
    assert feed.derived.table.read().count() == 3


def test_backlog_commits_in_micro_batches_and_resumes_after_crash(topic, places):
    for offset in range(3):
        topic.add(valid_records(offset, offset + 1))
    job = TopicIngest(topic.table.stream(maxBytesPerTrigger="5000"), *places)
    original_land = job.land
    job.land = lambda *args: original_land(*args) if job.table.is_new() else crash()
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.drain()
    assert 0 < job.table.read().count() < 4
    job.land = original_land
    assert collect_offsets(job.drain().table.read()) == [0, 1, 2, 3]
    assert len(job.table.folder.names()) > 1


def test_offset_outside_row_id_range_raises(spark):
    records_df = make_df(spark, valid_records(5 + 2**48), schemas.TOPIC_RECORDS)
    with pytest.raises(Exception, match="no row id for offset"):
        envelopes.parse_envelopes(records_df).select(*envelopes.raw_columns()).collect()


def test_deduplicates_overlap_between_backfill_and_live_stream(
    spark, topic, places, folder
):
    history_stream = SourceTable(spark, f"{folder}/archive", "topic_records").add(
        valid_records(1, 2, 3)
    )
    flush = FlushPolicy(max_seconds=0.1)
    live_job = backfill_and_go_live(
        history_stream, topic.add(valid_records(3, 4)), *places, flush=flush
    )
    topic.add(valid_records(5))
    assert collect_offsets(live_job.stop_when_idle().table.read()) == [1, 2, 3, 4, 5]


def test_published_records_continue_offsets_and_can_be_ingested(spark, folder, places):
    file_topics = FileTopics(spark, f"{folder}/topics")
    payloads_df = make_df(
        spark, [("<a/>", 1.5), (None, None)], "trade_msg string, msg_timestamp double"
    )
    start_time = time.time()
    for _ in range(2):
        file_topics.publish(publishing.wrap_envelopes(payloads_df))
    job = TopicIngest(file_topics.stream(["trades_stream"]), *places).drain()
    current_time_marker = F.when(
        F.col("msg_timestamp").between(start_time, time.time()), -1.0
    )
    ingested_df = job.table.read().select(
        "trade_msg", F.coalesce(current_time_marker, "msg_timestamp")
    )
    assert_rows(ingested_df, [("<a/>", 1.5), (None, -1.0)] * 2)


def test_backfill_settings_and_invalid_requests(spark):
    templates_df = make_df(spark, [(1, "<a>12345678</a>")], schemas.TEMPLATES)
    rows = [(n, 1, "7") for n in (9, 3, 5, 7)] + [
        (1, None, "7"),
        (2, 8, "7"),
        (4, 1, None),
    ]
    requests_df = make_df(spark, rows, schemas.SEND_REQUESTS)
    valid_df = publishing.get_valid_requests(requests_df, templates_df)
    for settings, timestamps in (
        ({"live_from": 104, "max_messages": 3}, [100, 102.5, 105]),
        ({"live_from": 105}, [100, 102.5, 107.5, 110]),
        ({"live_from": 99}, [100, 101.5, 104, 106.5]),
        ({"live_from": 0, "start": None}, [2.5, 5, 7.5, 10]),
    ):
        config = publishing.Backfill(**{"start": 100, "step": 2.5} | settings)
        timestamped_df = publishing.assign_request_timestamps(valid_df, config)
        assert_rows(
            timestamped_df.select("request_id", "msg_timestamp"),
            zip((3, 5, 7, 9), timestamps),
        )
    assert_rows(
        publishing.get_invalid_requests(requests_df, templates_df).select(
            "request_id", "reason"
        ),
        [(1, "no_template"), (2, "unknown_template"), (4, "no_trade_number")],
    )


def test_live_messages_are_not_published_before_their_timestamps(spark, folder):
    templates_df = make_df(spark, [(1, "<a/>")], schemas.TEMPLATES)
    requests_df = make_df(spark, [(n, 1, "7") for n in range(6)], schemas.SEND_REQUESTS)
    file_topics = FileTopics(spark, folder)
    config = publishing.Backfill(start=time.time() - 2, step=1.5)
    publish_backfill_then_live(requests_df, templates_df, file_topics, config)
    published_df = envelopes.parse_envelopes(file_topics.read()).select(
        *envelopes.raw_columns()
    )
    delay = F.col("record_metadata.create_time").cast("double") - F.col("msg_timestamp")
    assert_rows(
        published_df.agg(F.count_distinct("msg_timestamp"), F.min(delay) >= 0),
        [(6, True)],
    )


def test_kafka_columns_map_to_topic_records_and_back(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = topics.from_kafka_columns(
        make_df(spark, [(b"k", b"v", "t", 3, 9, START)], schema)
    )
    assert_schema(records_df, schemas.TOPIC_RECORDS)
    assert_rows(records_df, [(9, "t", 3, b"k", b"v", START)])
    kafka_df = topics.to_kafka_columns(records_df)
    assert_rows(kafka_df.select("topic", "key", "value"), [("t", b"k", b"v")])
