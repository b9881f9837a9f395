import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents, edge_case_documents, generate_text, write
from tests.support import assert_schema
from tradeloom.llm.crf import Crf
from tradeloom.llm.jobs import toxicity_scores
from tradeloom.llm.toxicity import fit_on_spans, score_toxicity
from tradeloom.llm.training import SampleLimit, sample_training_data

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
# Synthetic words that stand in for real insults.
INSULTS = ["zorbek", "zorbeling", "zorbast", "gribnax"]


def make_toxic_text(seed):
    """Return a text containing two consecutive insults, and their character span."""
    prefix = generate_text(seed, 20 + seed % 9)
    insults = " ".join(random.Random(seed).sample(INSULTS, 2))
    span = {"start": len(prefix) + 1, "end": len(prefix) + 1 + len(insults)}
    return f"{prefix} {insults.title()}, {generate_text(-seed, 20)}", span


@pytest.mark.parametrize("block", [1, 3, 100])
@pytest.mark.parametrize("lengths", [[1], [2], [5, 1, 3], [1, 1, 8]])
def test_marginals_match_brute_force(monkeypatch, lengths, block):
    monkeypatch.setattr("tradeloom.llm.crf._TOKENS_AT_ONCE", block)
    rng = np.random.default_rng(sum(lengths))
    model = Crf(rng.normal(size=sum(lengths)) * 2, rng.normal(size=(2, 2)))
    expected = []
    for scores in np.split(model.weights, np.cumsum(lengths)[:-1]):
        tags = np.array(list(product((0, 1), repeat=len(scores))))
        prev_tags = np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
        path_weights = np.exp(
            tags @ scores + model.transitions[prev_tags, tags].sum(axis=1)
        )
        expected += list(path_weights @ tags / path_weights.sum())
    is_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    feature_ids = np.arange(sum(lengths))[None]
    assert model.marginals(feature_ids, is_start) == pytest.approx(expected)
    assert model.pair_marginals(feature_ids, is_start)[:, 1].sum(
        axis=0
    ) == pytest.approx(expected)


def test_learns_annotated_spans(frame):
    rows = [(n, text, [span]) for n in range(60) for text, span in [make_toxic_text(n)]]
    rows += [(n, generate_text(n, 40), []) for n in range(60, 120)] + [
        (120, "x", None),
        (121, None, []),
    ]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "marks": SPANS_TYPE})
    model = fit_on_spans(
        frame(rows, schema).selectExpr("doc_id", "text", "marks AS spans")
    )

    text, span = make_toxic_text(500)
    docs_df = frame(make_documents(["İ\U0001f600 " + text, generate_text(501, 50)]))
    toxic_row, clean_row = score_toxicity(docs_df, model).orderBy("doc_id").collect()
    assert [predicted[:2] for predicted in toxic_row.spans] == [
        (span["start"] + 3, span["end"] + 3)
    ]
    assert toxic_row.score > 0.9 and clean_row.score < 0.1 and not clean_row.spans


def test_trains_on_document_labels_and_ignores_held_out_labels(spark, tmp_path):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1

    texts = [
        make_toxic_text(n)[0] if n % 4 == 0 else generate_text(n, 45)
        for n in range(400)
    ]
    labels = [(n, (n % 4 == 0) ^ is_held_out(n)) for n in range(400)]
    labels = [(n, int(toxic)) for n, toxic in labels] + [
        (None, 1),
        (9003, None),
        (1, 0),
        (9000, 1),
    ]
    rows = [*make_documents(texts), *edge_case_documents()]
    write(tmp_path, "labels", labels, LABEL_SCHEMA)
    result = toxicity_scores(spark, write(tmp_path, "documents", rows))
    assert_schema(
        result,
        "doc_id long, held_out boolean, score double, predicted int, spans string",
    )
    result = result.collect()
    assert len(result) == len(rows)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in result
    )
    assert {row.doc_id for row in result if row.predicted} == set(range(0, 400, 4))


def test_held_out_precision_and_recall_on_sample(spark, sample):
    folder, labels = sample("sf0.1", "labels")
    ground_truth = {doc_id: toxic for doc_id, _, toxic in labels}
    predictions = toxicity_scores(spark, folder).where("held_out").collect()
    outcomes = [
        (ground_truth[row.doc_id], row.predicted)
        for row in predictions
        if row.doc_id in ground_truth
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives / (true_positives + false_positives) >= 0.95
    assert true_positives / (true_positives + false_negatives) >= 0.9


def test_training_sample_is_bounded_and_class_balanced(frame):
    docs_df = frame(make_documents(f"{n:010}" for n in range(1000)))
    labels_df = docs_df.selectExpr("doc_id", "doc_id < 30 AS label")
    count_limited = sample_training_data(
        docs_df, labels_df, SampleLimit(documents=100, text_bytes=10**6)
    )
    assert len(count_limited) == 100 and sum(count_limited["label"].to_pylist()) == 30
    assert (
        len(
            sample_training_data(
                docs_df, labels_df, SampleLimit(documents=100, text_bytes=205)
            )
        )
        == 20
    )


@pytest.mark.parametrize(
    "texts, labels", [([], []), (["a b"], []), (["a b", "?"], [(0, 1)])]
)
def test_predicts_non_toxic_without_usable_training_data(
    spark, tmp_path, texts, labels
):
    write(tmp_path, "labels", labels, LABEL_SCHEMA)
    result = toxicity_scores(spark, write(tmp_path, "documents", make_documents(texts)))
    assert [row.predicted for row in result.collect()] == [0] * len(texts)
