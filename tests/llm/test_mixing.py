import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpus import document, edge_case_documents, write
from tradeloom.llm.jobs import source_mix
from tradeloom.llm.mixing import apply_mix, run_flight_phase, plan_mix


def expected_targets(sizes, weights):
    capped_targets = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = Fraction(
            sum(sizes.values()) - sum(capped_targets.values()), sum(uncapped.values())
        )
        over_cap = [
            source
            for source, weight in uncapped.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped_targets |= {source: 3 * sizes[source] for source in over_cap}


def group_by_source(rows):
    grouped = defaultdict(list)
    for row in rows:
        grouped[row.source].append(row)
    return grouped


def skewed_documents():
    rng = random.Random(3)
    sources = ["hot"] * 900 + ["B"] * 200 + ["a"] * 100 + ["é"] * 3
    sizes = [int(rng.lognormvariate(3, 1)) for _ in sources]
    return [
        document(n, "w " * sizes[n], source=source) for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    "sizes", [[90, 40, 30, 8, 7, 7, 2, 0], [9, 5, 5, 5, 5, 5, 5, 5], [0] * 8]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    sizes, probs = np.array(sizes, float), np.linspace(0.1, 0.9, len(sizes))
    rng = np.random.default_rng(0)
    samples = np.array([run_flight_phase(sizes, probs, rng) for _ in range(2000)])
    assert samples @ sizes == pytest.approx(probs @ sizes)
    assert samples.sum(axis=1) == pytest.approx(probs.sum())
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    assert samples.mean(axis=0) == pytest.approx(probs, abs=0.04)


def test_sources_meet_target_sizes(spark, tmp_path):
    rows = [
        *skewed_documents(),
        *edge_case_documents(),
        document(7000, "", source="silent"),
    ]
    result = source_mix(spark, write(tmp_path, "documents", rows)).collect()
    expected = [(row[0], row[3], len((row[1] or "").encode().split())) for row in rows]
    assert Counter((row.doc_id, row.source, row.size) for row in result) == Counter(
        expected
    )

    sizes = {
        source: sum(row.size for row in group)
        for source, group in group_by_source(result).items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_targets(
        sizes, {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    )
    for source, group in group_by_source(result).items():
        assert {row.source_size for row in group} == {sizes[source]}
        assert [row.target for row in group] == pytest.approx(
            [float(targets[source])] * len(group)
        )
        assert all(0 <= row.taken <= 3 * row.size for row in group)
        max_size = max(row.size for row in group)
        assert abs(sum(row.taken for row in group) - targets[source]) <= max_size / 2


def test_small_blocks_balance_words_and_documents_deterministically(scattered, frame):
    docs_df = frame(skewed_documents())
    weights = [("hot", 3.0), ("B", 2.0), ("a", 1.0), ("absent", 5.0)]
    weights = scattered.createDataFrame(weights, "source string, weight double")
    plan_df = plan_mix(docs_df, weights, share=0.8, block_size=32)
    rows = plan_df.collect()
    for source, group in group_by_source(rows).items():
        rate = group[0].target / group[0].source_size
        assert (rate == 0) == (source == "é")
        assert sum(row.copies * row.size for row in group) == pytest.approx(
            group[0].target, rel=0.01
        )
        assert sum(row.copies for row in group) == pytest.approx(
            rate * len(group), abs=2
        )
    repartitioned_plan_df = plan_mix(
        docs_df.repartition(7), weights, share=0.8, block_size=32
    )
    assert sorted(repartitioned_plan_df.collect()) == sorted(rows)

    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == [*docs_df.columns, "copy"]
    expected = [(row.doc_id, copy + 1) for row in rows for copy in range(row.copies)]
    assert sorted(mixed_df.select("doc_id", "copy").collect()) == sorted(expected)


def test_empty_table(frame):
    assert apply_mix(frame([]), plan_mix(frame([]), [1, 2])).collect() == []
