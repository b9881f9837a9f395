"""Test stateful streaming jobs on out-of-order edge-case batches, with restarts and crashes."""

import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import edge_case_tables
from tests.brute_force import files, live
from tests.brute_force.data import by, drop_nulls
from tests.samples import time_at, make_df, raw_row, report
from tests.streams import SourceTable, crash, delete_last_commit
from tests.support import assert_rows, collect_rows
from tradeloom.operators.statements import deliver_uploads
from tradeloom.plans.live import stream_dedup_messages
from tradeloom.sources import schemas
from tradeloom.sources.dataset import Dataset
from tradeloom.sources.stage import Stage
from tradeloom.streaming.clearing import ClearingMatch
from tradeloom.streaming.delivery import MessageDeduplicator, PartyEnrichment
from tradeloom.streaming.monitors import MinuteCounts, RejectRate
from tradeloom.streaming.open_notional import OpenNotional
from tradeloom.streaming.sessions import PortfolioSessions
from tradeloom.streaming.statements import StatementUpsert


@pytest.fixture
def raw(spark, folder):
    return SourceTable(spark, folder, "trades_stream")


@pytest.fixture
def places(folder):
    return f"{folder}/table", f"{folder}/progress"


@pytest.fixture
def run_in_waves(raw, places):
    def run(job_class):
        rows = edge_case_tables()["trades_stream"]
        job_class(raw.add(rows[::2]), *places).drain()
        delete_last_commit(job_class(raw.add(rows[1::2]), *places).drain())
        return job_class(raw.table.stream(), *places).drain()

    return run


@pytest.mark.parametrize(
    "job_class, expected",
    [
        (MinuteCounts, live.stream_minute_counts),
        (RejectRate, live.stream_reject_rate),
        (ClearingMatch, live.stream_clearing_match),
        (PortfolioSessions, live.stream_portfolio_sessions),
        (OpenNotional, live.stream_open_notional),
    ],
)
def test_streaming_table_matches_batch_result(
    run_in_waves, dataset, job_class, expected
):
    assert_rows(run_in_waves(job_class).table.read(), expected(dataset("awkward")))


def test_enrichment_emits_each_report_exactly_once(spark, run_in_waves, dataset):
    tables = dataset("awkward")
    directory_df = Dataset(spark, tables.folder).table("party_directory")
    job = run_in_waves(partial(PartyEnrichment, directory=directory_df))
    assert_rows(job.table.read(), live.stream_party_enrich(tables))


def assert_deduplicated(df, tables):
    get_fields = by("sender message_id row_id trade_id sequence_no notional")
    source_rows = set(map(get_fields, drop_nulls(tables.reports, "message_id")))
    assert set(collect_rows(df)) <= source_rows
    assert_rows(df.select("sender", "message_id"), {row[:2] for row in source_rows})


def test_removes_duplicate_messages(spark, tables):
    assert_deduplicated(stream_dedup_messages(spark, tables.folder), tables)


def test_deduplication_state_persists_across_restarts(run_in_waves, dataset):
    job = run_in_waves(MessageDeduplicator)
    tables = dataset("awkward")
    assert_deduplicated(job.table.read(), tables)
    count_with_id = len(drop_nulls(tables.reports, "message_id"))
    assert job.set_aside.read().count() == len(tables.raw) - count_with_id


def test_late_report_merges_two_sessions(raw, places):
    def ingest_and_get_sessions(*seconds):
        rows = [raw_row(second, report(created=time_at(second))) for second in seconds]
        sessions_df = PortfolioSessions(raw.add(rows), *places).drain().table.read()
        return sessions_df.select("session_start", "session_end", "report_count")

    assert_rows(
        ingest_and_get_sessions(0, 3600),
        [(time_at(0), time_at(0), 1), (time_at(3600), time_at(3600), 1)],
    )
    assert_rows(ingest_and_get_sessions(1800), [(time_at(0), time_at(3600), 3)])


def test_clearing_match_is_updated_only_by_earlier_decision(raw, places):
    def ingest_and_get_matches(row_id, seconds, event="Decided"):
        stream = raw.add(
            [raw_row(row_id, report(created=time_at(seconds), event=event))]
        )
        matches_df = ClearingMatch(stream, *places).drain().table.read()
        return matches_df.select("row_id", "decision_row_id")

    assert_rows(ingest_and_get_matches(1, 4000), [])
    assert_rows(ingest_and_get_matches(2, 3000, "Booked"), [(2, 1)])
    assert_rows(ingest_and_get_matches(3, 2999), [(2, 1)])
    assert_rows(ingest_and_get_matches(4, 3700), [(2, 4)])


def test_total_without_open_trades_is_deleted_despite_crash_between_commits(
    raw, places
):
    OpenNotional(raw.add([raw_row(1, report("T", 1, party1="FIRST"))]), *places).drain()
    job = OpenNotional(raw.add([raw_row(2, report("T", 2, party1="SECOND"))]), *places)
    job._trades.upsert = crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.drain()
    totals_df = OpenNotional(raw.table.stream(), *places).drain().table.read()
    assert_rows(totals_df.select("party1", "open_trades"), [("SECOND", 1)])


def test_statement_upsert_is_idempotent_and_keeps_latest_upload(
    spark, folder, places, dataset
):
    inbox = Stage(spark, f"{folder}/inbox")
    uploads = sorted(edge_case_tables()["staged_files"], key=lambda upload: upload[2])
    for batch in (uploads[9:], uploads[:9]):
        deliver_uploads(make_df(spark, batch, schemas.UPLOADS), inbox)
        job = StatementUpsert(inbox, *places).drain()
    delete_last_commit(job)

    columns = ("murex_trade_id", "file_id", "party1", "party2", "usi", "times_listed")
    listings_df = job.drain().table.read().select(*columns)
    assert_rows(listings_df, files.stream_staged_upsert(dataset("awkward")))
    reason_counts = dict(collect_rows(job.quarantined().groupBy("reason").count()))
    assert reason_counts.pop("no_trade_id") > 0
    assert reason_counts == {"malformed": 2, "wrong_root": 1, "empty": 1}


def test_arbitrarily_named_files_are_ordered_by_modification_time(
    spark, tmp_path, places
):
    inbox = Stage(spark, str(tmp_path / "inbox"))
    for name, mtime in (("newer", 2_000_000), ("older", 1_000_000)):
        path = tmp_path / "inbox" / f"{name}.xml"
        path.write_text(f'<data><row MUREX_TRADE_ID="1" USI="{name}"/></data>')
        os.utime(path, (mtime, mtime))
        listings_df = StatementUpsert(inbox, *places).drain().table.read()
    assert_rows(listings_df.select("usi", "times_listed"), [("newer", 2)])
