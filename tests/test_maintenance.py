"""Test that batch jobs which modify stored tables are safe to rerun."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.samples import envelope, make_df, make_raw_df, raw_row, record, report
from tests.support import assert_rows
from tradeloom.operators import raw_table
from tradeloom.operators.trade_state import TradeState
from tradeloom.sources import schemas

INCOMING = [
    record(1, envelope(report("AMENDED", 2, party1="LOSES-THE-TIE"))),
    record(2, envelope(report("AMENDED", 2, party1="NEWER"))),
    record(3, envelope(report("STALE", 5, party1="IGNORED"))),
    record(4, envelope(report("NEW", 1))),
    record(5, envelope(report("NEW", None))),
    record(6, envelope("<other/>")),
    record(7, b"{"),
]


@pytest.fixture
def state(spark, folder):
    state = TradeState(spark, f"{folder}/trades")
    state.load(make_raw_df(spark, report("AMENDED", 1), report("STALE", 5)))
    return state


def test_merge_is_idempotent(spark, state):
    records_df = make_df(spark, INCOMING * 2, schemas.TOPIC_RECORDS)
    trades = [("AMENDED", "NEWER"), ("STALE", "FUND-A"), ("NEW", "FUND-A")]
    for actions in (["updated", "kept", "inserted"], ["kept"] * 3):
        merged_df = state.merge(records_df).select("trade_id", "party1", "merge_action")
        assert_rows(
            merged_df, [(*trade, action) for trade, action in zip(trades, actions)]
        )
    reasons = ["no_sequence_number", "no_report", "not_json"]
    assert_rows(
        state.set_aside.read(),
        [(*row, reason) for row, reason in zip(INCOMING[4:], reasons)],
    )


def test_write_failure_during_merge_leaves_state_readable(spark, state, monkeypatch):
    original_upsert = state.table.upsert
    error_col = F.raise_error("made-up failure").cast("string")
    monkeypatch.setattr(
        state.table, "upsert", lambda df: original_upsert(df.withColumn("x", error_col))
    )
    with pytest.raises(Exception, match="made-up failure"):
        state.merge(make_df(spark, INCOMING, schemas.TOPIC_RECORDS))
    state_df = state.table.read().select("trade_id", "sequence_no")
    assert_rows(state_df, [("AMENDED", 1), ("STALE", 5)])


def test_compaction_overwrites_only_affected_partitions_and_is_idempotent(
    spark, folder
):
    day1, day2 = date(1970, 1, 1), date(1970, 1, 2)
    original_row = raw_row(1, "<a/>", time=5.0)
    same_offset_row = (3, original_row[1], "<b/>", 5.0)
    rows = [
        original_row,
        (2, *original_row[1:]),
        same_offset_row,
        raw_row(4, None, time=86400.0),
    ]
    stats_df = raw_table.compact(make_df(spark, rows, schemas.RAW), f"{folder}/days")
    assert_rows(stats_df, [(day1, 2, 1, 1, 8), (day2, 1, 0, 4, 0)])

    rerun_df = make_df(spark, [raw_row(9, "é", time=86401.0)], schemas.RAW)
    assert_rows(raw_table.compact(rerun_df, f"{folder}/days"), [(day2, 1, 0, 9, 2)])
    recompaction_stats_df = raw_table.compact(
        spark.read.parquet(f"{folder}/days"), f"{folder}/again"
    )
    assert_rows(recompaction_stats_df, [(day1, 2, 0, 1, 8), (day2, 1, 0, 9, 2)])
