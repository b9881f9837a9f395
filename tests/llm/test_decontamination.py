import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import make_documents, edge_case_documents, generate_text
from tests.support import assert_rows, collect_rows
from tradeloom.llm.decontamination import (
    _BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from tradeloom.llm.edit_distance import Walks, closest_matches
from tradeloom.llm.jobs import benchmark_contamination

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def min_edit_distance(item, words):
    row = [0] * (len(words) + 1)
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(prev_row[i] + (word != item_word), prev_row[i + 1] + 1, row[i] + 1)
            )
    return min(row)


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        new_words = [generate_text(rng.random(), 1)]
        words[i : i + 1] = rng.choice([[], new_words, new_words + [words[i]]])
    return words


@given(*[st.lists(st.integers(1, 3), min_size=1, max_size=12)] * 2)
def test_closest_matches_returns_exact_edit_distance(item, words):
    matches = closest_matches(
        np.array([item + [9]]), np.array([len(item)]), np.array([words])
    )
    edits, start, end = (int(column[0]) for column in matches)
    assert (
        edits
        == min_edit_distance(item, words)
        == min_edit_distance(item, words[start:end])
    )


def test_recall_against_brute_force(frame):
    rng = random.Random(2)
    items = [
        generate_text(n, size).split()
        for n, size in enumerate((7, 14, 20, 27, 41, 60, 150))
    ]
    texts = []
    for n in range(280):
        item = items[n % len(items)]
        passage = apply_random_edits(
            item, int(0.15 * len(item)) + (n % 10 == 0) * 4, rng
        )
        texts.append(
            " ".join(
                [generate_text(-n, n % 9), *passage, generate_text(n + 0.5, n % 4)]
            )
        )
    expected = {
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := min_edit_distance(item, text.split())) <= 0.15 * len(item)
    }
    benchmark_df = frame(list(enumerate(map(" ".join, items))), ITEM_SCHEMA)
    result = find_contamination(
        frame(make_documents(texts)), benchmark_df, block_bytes=1200
    )
    actual = {row[:3] for row in collect_rows(result)}
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected) > 200


@pytest.fixture
def embedded_starts(monkeypatch):
    """Provide a function that searches a text and returns the embedded windows' start offsets."""
    starts, original_keys = set(), Walks.keys

    def record_starts(walks, words, batch):
        starts.update(batch.tolist())
        return original_keys(walks, words, batch)

    def search(index, text):
        starts.clear()
        index.search(pa.array([text]))
        return starts

    monkeypatch.setattr(Walks, "keys", record_starts)
    return search


def build_index(items):
    return _BenchmarkIndex(
        pa.table([range(len(items)), items], schema=ITEM_SCHEMA), 0.15, 0.99
    )


def test_shared_vocabulary_yields_few_candidate_windows(embedded_starts):
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(200)]
    items = [" ".join(rng.choices(vocabulary, k=size)) for size in [30, 100, 127] * 100]
    clean_text = " ".join(rng.choices(vocabulary, k=5000))
    assert len(embedded_starts(build_index(items), clean_text)) < 50


@pytest.mark.parametrize("size", [1, 2, 3, 7, 14, 15, 27, 47, 64])
def test_windows_within_edit_threshold_are_not_skipped(embedded_starts, size):
    rng = random.Random(size)
    item = [f"w{n}" for n in range(size)]
    index = build_index([" ".join(item)])
    for n in range(150):
        words = [
            generate_text(n, n % 3),
            *apply_random_edits(item, int(0.15 * size), rng),
            generate_text(-n, n % 2 * 70),
        ]
        assert n % 3 in embedded_starts(index, " ".join(words))


def test_edge_case_rows(frame):
    item = "Quel été, said the ninth walrus, without any haste"
    upper_text = "É! " + "!! ".join(item.upper().split()) + " é"
    halves = ["quel été said the ninth", "walrus without any haste"]
    rows = [
        *edge_case_documents(),
        *make_documents([item, upper_text, f"{item} {item}", *halves]),
    ]
    rows += [rows[-5], (None, item, None, None, None)]
    benchmark_df = frame(
        [(1, item), (1, item), (None, "zebra"), (2, None), (3, ""), (4, "?")],
        ITEM_SCHEMA,
    )
    docs_df = frame([*rows, *make_documents(["a Zebra"], start=7)])

    match = 1, 0, 0, len(item)
    expected = [
        (0, *match),
        (0, *match),
        (None, *match),
        (2, *match),
        (7, None, 0, 2, 7),
    ]
    assert_rows(
        find_contamination(docs_df, benchmark_df),
        [*expected, (1, 1, 0, 3, len(upper_text) - 2)],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select(docs_df.columns[:5]),
        [*edge_case_documents(), *make_documents(halves, start=3)],
    )


@pytest.mark.parametrize("texts, items", [([], [(1, "a b")]), (["a b"], [])])
def test_empty_tables(frame, texts, items):
    assert (
        find_contamination(
            frame(make_documents(texts)), frame(items, ITEM_SCHEMA)
        ).count()
        == 0
    )


def test_finds_all_exact_matches_in_sample(spark, sample):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", (text or "").lower()), ""])

    folder, docs = sample("sf0.01")
    items = [
        (item_id, normalize(text)) for item_id, text in sample("sf0.01", "benchmark")[1]
    ]
    texts = [(row[0], normalize(row[1])) for row in docs]
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, passage in items
        if passage in text
    ]
    assert expected
    matches_df = benchmark_contamination(spark, folder).where("edits = 0")
    assert_rows(matches_df.select("doc_id", "item_id"), expected)
