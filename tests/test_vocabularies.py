import inspect

import pytest

from tests.awkward import edge_case_tables, write_dataset
from tests.samples import party, make_raw_df, report
from tests.support import assert_rows, collect_rows
from tradeloom.cli import available_jobs
from tradeloom.operators.vocabularies import (
    UnknownVocabularyWarning,
    write_by_vocabulary,
)
from tradeloom.plans.messages import vocabulary_feed
from tradeloom.vocabulary import Vocabulary

CUSTOM_VOCABULARY = Vocabulary(
    root="notice", namespace="urn:mine", booking_scheme="urn:mine:id"
)


def to_custom_vocabulary(document):
    renamed = document.replace("eventActivityReport", CUSTOM_VOCABULARY.root)
    renamed = renamed.replace(
        "urn:example:booking-id", CUSTOM_VOCABULARY.booking_scheme
    )
    return renamed.replace("urn:example:reporting", CUSTOM_VOCABULARY.namespace)


def test_every_document_is_assigned_an_outcome(spark, folder):
    custom_xml = to_custom_vocabulary(report("M"))
    rejected_xml = to_custom_vocabulary(report(extra=party(None, "X")))
    raw_df = make_raw_df(
        spark, report(), custom_xml, rejected_xml, "<a/>", "<a/>", "<p:a/>", None
    )
    with pytest.warns(UnknownVocabularyWarning, match="2 with root a in None"):
        result = write_by_vocabulary(
            raw_df,
            {"usual": Vocabulary(), "mine": CUSTOM_VOCABULARY},
            f"{folder}/messages",
        )
    assert_rows(
        result.selectExpr(
            "root_namespace", "vocabulary", "outcome", "message:murex_trade_id::string"
        ),
        [
            ("urn:example:reporting", "usual", "parsed", "T1"),
            ("urn:mine", "mine", "parsed", "M"),
            ("urn:mine", "mine", "rejected", None),
            *[(None, None, "unknown", None)] * 2,
            *[(None, None, "malformed", None)] * 2,
        ],
    )


@pytest.mark.filterwarnings(
    "ignore::tradeloom.operators.vocabularies.UnknownVocabularyWarning"
)
def test_default_vocabulary_produces_expected_messages(spark, tables):
    result = vocabulary_feed(spark, tables.folder)
    namespaces = [
        (row.row_id, row.root and row.root.namespaceURI) for row in tables.raw
    ]
    assert_rows(result.select("row_id", "root_namespace"), namespaces)
    keys = result.columns[4:]
    parsed = result.where("vocabulary = 'reporting' AND outcome = 'parsed'").select(
        "row_id", *keys
    )
    assert_rows(
        parsed, [(r.row_id, *map(r.message.get, keys)) for r in tables.raw if r.message]
    )


@pytest.mark.parametrize(
    "name",
    [
        "trades_newest_first",
        "party_pivot",
        "swap_legs",
        "activity_rollup",
        "stream_open_notional",
    ],
)
def test_jobs_return_same_rows_with_custom_vocabulary(spark, dataset, tmp_path, name):
    rows = [
        (row_id, metadata, text and to_custom_vocabulary(text), timestamp)
        for row_id, metadata, text, timestamp in edge_case_tables()["trades_stream"]
    ]
    job = available_jobs()[name]
    result = job(
        spark, write_dataset(tmp_path, {"trades_stream": rows}), CUSTOM_VOCABULARY
    )
    assert_rows(result, collect_rows(job(spark, dataset("awkward").folder)))
