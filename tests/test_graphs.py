import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.brute_force.data import group
from tests.samples import make_df
from tests.support import Approx, assert_rows, collect_rows
from tradeloom.operators import graphs
from tradeloom.sources.folders import Folder
from tradeloom.sources.workspace import get_checkpoint_dir


@pytest.fixture(scope="module")
def parents():
    """Parent map with shuffled node IDs: a long chain, a star, a self-loop and cycles with tails."""
    node_ids = random.Random(5).sample(range(1000), 1000)
    edges = (
        {n: n + 1 for n in range(90)} | {n: 50 for n in range(100, 140)} | {150: 150}
    )
    edges |= {n: n + 1 for n in range(200, 260)} | {260: 240}
    edges |= {n: n + 1 for n in range(300, 320)} | {320: 319}
    return {node_ids[node]: node_ids[parent] for node, parent in edges.items()}


@pytest.fixture
def new_working_tables(spark):
    """Return a callable listing entries added to the shared checkpoint directory during the test."""
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    initial_names = set(checkpoint_dir.names())
    return lambda: set(Folder(spark, get_checkpoint_dir(spark)).names()) - initial_names


def _walk_ancestors(parents, node):
    path = [node]
    while path[-1] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_find_roots_returns_root_and_depth(scattered, parents, new_working_tables):
    result = graphs.find_roots(
        make_df(scattered, parents.items(), "node int, parent int")
    )
    paths = [_walk_ancestors(parents, node) for node in parents]
    root_depths = [
        (None, None) if path[-1] in parents else (path[-1], len(path) - 1)
        for path in paths
    ]
    assert_rows(
        result, [(node, *root_depth) for node, root_depth in zip(parents, root_depths)]
    )
    assert len(new_working_tables()) == 1


def test_subtree_totals_count_each_node_once(spark, parents):
    values = [(node, node % 2, node) for node in [*parents, -1] if node % 5]
    result = graphs.aggregate_subtrees(
        make_df(spark, parents.items(), "node int, parent int"),
        make_df(spark, values, "node int, kind int, amount bigint"),
        ["kind"],
        ["amount"],
    )
    totals = Counter()
    for node, kind, amount in values:
        totals.update(
            {(ancestor, kind): amount for ancestor in _walk_ancestors(parents, node)}
        )
    assert_rows(result, [(*key, total) for key, total in totals.items()])


def test_connected_components_across_partitions(scattered, parents, new_working_tables):
    nodes = {*parents, *parents.values(), -1}
    result = graphs.connected_components(
        make_df(scattered, [(node,) for node in nodes], "node int"),
        make_df(scattered, parents.items(), "left int, right int"),
    )

    def get_component_id(node):
        return min(_walk_ancestors(parents, _walk_ancestors(parents, node)[-1]))

    components = [
        [node for node, _ in rows]
        for rows in group(collect_rows(result), lambda r: r[1]).values()
    ]
    assert sorted(map(sorted, components)) == sorted(
        map(sorted, group(nodes, get_component_id).values())
    )
    assert len(new_working_tables()) == 1


def test_page_rank_matches_exact_solution(scattered):
    """The star and path graphs are bipartite, the worst case for plain power iteration."""
    star = [(0, n) for n in range(1, 20)]
    path = pairwise(range(20, 30))
    pairs = [*star, *path, (30, 31), (31, 32), (30, 32)]
    edges = [(left, right, 1 + right % 4) for left, right in pairs]
    weights = np.zeros((33, 33))
    for left, right, weight in edges:
        weights[left, right] = weights[right, left] = weight
    exact_ranks = np.linalg.solve(
        np.eye(33) - 0.85 * weights / weights.sum(0), np.full(33, 0.15 / 33)
    )

    result = graphs.page_rank(
        make_df(scattered, edges, "left int, right int, weight int")
    )
    degrees = np.count_nonzero(weights, axis=0).tolist()
    assert_rows(
        result, [(n, degrees[n], Approx(exact_ranks[n], rel=1e-8)) for n in range(33)]
    )


def test_page_rank_does_not_broadcast_edges_or_ranks(spark, monkeypatch, capsys):
    def with_explain(store):
        def explain_and_store(df, *args):
            df.explain()
            return store(df, *args)

        return explain_and_store

    for name in ("stored", "stored_with_count"):
        monkeypatch.setattr(graphs, name, with_explain(getattr(graphs, name)))
    triangle_df = make_df(
        spark, [(0, 1, 1), (1, 2, 1), (0, 2, 1)], "left int, right int, weight int"
    )
    result = graphs.page_rank(triangle_df)
    assert_rows(result, [(node, 2, Approx(1 / 3)) for node in range(3)])
    result.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
