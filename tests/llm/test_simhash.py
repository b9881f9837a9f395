import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import make_documents, edge_case_documents, generate_text, write
from tests.support import assert_rows
from tradeloom.llm.jobs import near_duplicates
from tradeloom.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups(rows, max_distance=4):
    """Return each row's ID, fingerprint and connected component's minimum ID, by brute force."""
    fingerprints = [simhash(row[1]) for row in rows]
    unvisited, min_ids = set(fingerprints), {}
    while unvisited:
        component = [unvisited.pop()]
        for current in component:
            neighbours = {
                other
                for other in unvisited
                if (current ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbours
            component += neighbours
        ids = [
            row[0]
            for row, fp in zip(rows, fingerprints)
            if fp in component and row[0] is not None
        ]
        min_ids |= dict.fromkeys(component, min(ids, default=None))
    return [(row[0], fp, min_ids[fp]) for row, fp in zip(rows, fingerprints)]


@pytest.mark.parametrize("count", [0, 10**6, 10**9, 10**11])
def test_similar_fingerprints_match_under_at_least_one_mask(count):
    rng = random.Random(count)
    masks = build_block_masks(count, 4)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_sample_and_edge_cases_match_brute_force(spark, tmp_path, sample):
    short_docs = make_documents(
        ["One", "one", "ONE two", "É", "é", "a b c", "a  b\nc"], start=5000
    )
    rows = [*sample("sf0.01")[1], *edge_case_documents(), *short_docs]
    result = near_duplicates(spark, write(tmp_path, "documents", rows))
    assert_rows(
        result,
        [(doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in groups(rows)],
    )


def test_skewed_buckets_and_long_chains_preserve_connected_components(scattered, frame):
    rng = random.Random(4)
    words = generate_text(0, 600).split()
    texts = []
    for n in range(300):
        words[rng.randrange(len(words))] = f"edit{n}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    result = find_near_duplicate_groups(
        frame(make_documents(texts)), max_distance=3, cell_size=3
    )
    expected = [
        (doc_id, group_id) for doc_id, _, group_id in groups(make_documents(texts), 3)
    ]
    assert 1 < len({group_id for _, group_id in expected}) < 100
    assert_rows(result.drop("fingerprint"), expected)


def test_deduplication_keeps_one_row_per_group(frame):
    text = generate_text(1, 400)
    docs_df = frame(
        [*edge_case_documents(), *make_documents([text + " end", text, text.upper()])]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [
        0,
        9000,
        9003,
        9004,
        9005,
        9006,
        9006,
        None,
        None,
        9007,
        9008,
        -(2**62),
    ]
    assert_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_empty_table(frame):
    assert find_near_duplicate_groups(frame([])).collect() == []
