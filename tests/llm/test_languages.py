import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    SYLLABLES,
    document,
    make_documents,
    edge_case_documents,
    generate_text,
    write,
)
from tests.support import assert_rows
from tradeloom.llm import languages
from tradeloom.llm.jobs import language_predictions
from tradeloom.llm.languages import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
    filter_identified,
)


def labelled_documents():
    return [
        document(n, generate_text(n, 30, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]


@pytest.mark.parametrize("count, errors", [(4, 1), (5, 3), (12, 5), (100, 8)])
def test_decode_corrects_bit_errors(count, errors):
    codewords = build_codewords(count)
    margins = 4 * codewords
    for row in margins:
        row[random.Random(row.tobytes()).sample(range(len(row)), errors)] *= -1
    model = LanguageModel([], codewords, np.ones_like(codewords), np.zeros(0))
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(count))


@pytest.fixture(scope="module")
def random_model():
    codewords = build_codewords(3)
    weights = np.random.default_rng(0).normal(
        size=(codewords.shape[1], 1 << languages._SLOT_BITS)
    )
    return LanguageModel([*SYLLABLES], codewords, np.ones_like(codewords), weights)


@settings(deadline=None)
@given(
    st.lists(st.text("aÉж 1\n", max_size=12), min_size=1, max_size=4),
    st.integers(1, 60),
)
def test_predictions_are_independent_of_batching_and_chunk_size(
    random_model, texts, chunk_size
):
    unbatched = [random_model.judge(pa.array([text]), 0.1)[0].as_py() for text in texts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(languages, "_CHARACTERS_AT_ONCE", chunk_size)
        batched = random_model.judge(pa.array(texts), 0.1).to_pylist()
    assert batched == list(map(pytest.approx, unbatched))


def test_handles_edge_cases_and_ignores_held_out_labels(spark, tmp_path):
    ground_truth = labelled_documents()
    held_out_ids = {
        row[0] for row in ground_truth if zlib.crc32(str(row[0]).encode()) % 3 == 1
    }
    rows = [
        document(*row[:2], "zz") if row[0] in held_out_ids else row
        for row in ground_truth
    ]
    rows += edge_case_documents()
    result = language_predictions(spark, write(tmp_path, "documents", rows)).collect()
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    predictions = {row.doc_id: row for row in result}
    assert [predictions[row[0]].lang_pred for row in ground_truth] == [
        row[2] for row in ground_truth
    ]
    assert {
        row[0] for row in ground_truth if predictions[row[0]].held_out
    } == held_out_ids
    assert {predictions[n][2:4] for n in (9000, 9001, 9002, -(2**62))} == {("und", 0)}
    assert {predictions[n].lang_pred for n in (9003, 9004, 9007)} == {"aa"}


def test_unknown_script_is_ambiguous_and_rejected(frame):
    model = fit_language_model(frame(labelled_documents()))
    docs_df = frame(
        make_documents(
            [generate_text(-1, 8, "bb"), "αυτήηγλώσσαείναιάγνωστη", "42", None]
        )
    )
    predictions_df = identify_languages(docs_df, model).select(
        "doc_id", "ambiguous", "rejected"
    )
    assert_rows(
        predictions_df,
        [(0, False, False), (1, True, True), (2, False, True), (3, False, True)],
    )
    assert (
        filter_identified(docs_df, model).collect()
        == docs_df.where("doc_id = 0").collect()
    )


def test_held_out_accuracy_on_sample(spark, sample):
    folder, rows = sample("sf0.01")
    ground_truth = {row[0]: row[2] for row in rows}
    result = language_predictions(spark, folder).where("held_out").collect()
    assert sum(
        row.lang_pred == ground_truth[row.doc_id] for row in result
    ) >= 0.98 * len(result)
    assert sum(row.ambiguous for row in result) <= 0.01 * len(result)


@pytest.mark.parametrize(
    "rows, verdict",
    [
        ([], ("und", 0)),
        ([document(1, "1", "aa")], ("und", 0)),
        (make_documents(["ka"]), ("aa", 1)),
    ],
)
def test_training_on_zero_or_one_language(frame, rows, verdict):
    model = fit_language_model(frame(rows))
    assert_rows(
        identify_languages(frame(make_documents(["mi"])), model),
        [(0, *verdict, False, False)],
    )
    assert identify_languages(frame([]), model).collect() == []
