"""Graph algorithms implemented with joins and aggregations.

There is no depth limit: the number of iterations is logarithmic in the length of the longest chain.
Iterations are checkpointed to the shared folder, so a lost executor costs at most one iteration,
and Spark can broadcast a join side that turns out small or split a high-degree node's skewed rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.sources.workspace import drop_working_table, stored, stored_with_count

# Joins per pointer-jumping iteration. Each iteration multiplies the distance covered by this plus 1.
_JUMPS_PER_ITERATION = 3
_MIN_EDGES_PER_TASK = 10_000
# Number of PageRank iterations between checkpoints, at which convergence is also checked.
_CHECKPOINT_INTERVAL = 4


def _run_pointer_jumping(parent_links: DataFrame) -> list[DataFrame]:
    """Follow ``node`` to ``parent`` by pointer jumping, and return the state after each iteration.

    Each node tracks its ``target`` after ``hops`` links, whether it is still active (``climbing``),
    and the ancestors visited in this iteration at multiples of the stride (``stops``). A cycle is
    detected when two consecutive path segments share a ``least`` node, which becomes its ``ring`` ID.
    """
    nodes = parent_links.selectExpr(
        "node",
        "parent AS target",
        "1L AS hops",
        "node AS least",
        "nullif(node, node) AS ring",
        "true AS climbing",
    )
    states, stride, unresolved = [], 1, True
    while unresolved:
        jump_table = nodes.selectExpr(
            "node AS target", "struct(target, hops, least, ring) AS ahead"
        )
        nodes = nodes.withColumn("stops", F.expr("slice(array(node), 1, 0)"))
        active_nodes = nodes.where("climbing").withColumn("stretch", F.col("least"))
        for jump in range(1, _JUMPS_PER_ITERATION + 1):
            active_nodes = active_nodes.join(jump_table, "target", "left").selectExpr(
                "node",
                f"IF(hops = {jump * stride}, array_append(stops, target), stops) AS stops",
                "coalesce(ahead.target, target) AS target",
                "hops + coalesce(ahead.hops, 0) AS hops",
                "least(least, ahead.least) AS least",
                "coalesce(ring, ahead.ring, IF(stretch = ahead.least, stretch, NULL)) AS ring",
                "ahead IS NOT NULL AS climbing",
                "ahead.least AS stretch",
            )
        nodes, unresolved = stored_with_count(
            active_nodes.drop("stretch").unionByName(nodes.where("NOT climbing")),
            F.expr("count_if(climbing AND ring IS NULL)"),
        )
        states.append(nodes)
        stride *= _JUMPS_PER_ITERATION + 1
    return states


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Find each ``node``'s root (``end``) and the number of ``hops`` to reach it.

    ``parent_links`` has one row per node that has a ``parent``. Both results are null for a node
    that leads into a cycle.
    """
    *intermediate_states, final_state = _run_pointer_jumping(parent_links)
    for state in intermediate_states:
        drop_working_table(state)
    return final_state.selectExpr(
        "node", "IF(climbing, NULL, target) AS end", "IF(climbing, NULL, hops) AS hops"
    )


def aggregate_subtrees(
    parent_links: DataFrame,
    values: DataFrame,
    group_keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum the measures over each ``node`` and all its descendants, by group.

    Totals propagate up in strides that grow with each iteration, so no node is joined to all its
    ancestors. Each cycle member gets the total of all nodes leading into the cycle, counted once.
    """
    states = _run_pointer_jumping(parent_links)
    rootless_nodes = states[-1].where("climbing")
    # All members of a cycle have advanced equally far, so each is the target of one member.
    cycle_members = rootless_nodes.selectExpr("target AS node", "ring")
    sums = [F.sum(name).alias(name) for name in measures]

    totals = values
    for state in states:
        receivers = F.expr(
            "explode(coalesce(array_append(stops, node), array(node))) AS node"
        )
        totals = (
            totals.join(state.select("node", "stops"), "node", "left")
            .select(receivers, *group_keys, *measures)
            .groupBy("node", *group_keys)
            .agg(*sums)
            .join(cycle_members, "node", "left_anti")
        )
    by_cycle = values.join(rootless_nodes.select("node", "ring"), "node").groupBy(
        "ring", *group_keys
    )
    return totals.unionByName(
        by_cycle.agg(*sums).join(cycle_members.distinct(), "ring").drop("ring")
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``leader``, if it has one."""
    joined = df.join(leaders.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _contract_to_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Within each edge batch, link every ``node`` to its component's lowest-ranked ``leader``.

    Connectivity is preserved. Nodes are ranked by a seeded hash, returned as the leader's ``rank``.
    """

    def link_to_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes = pd.DataFrame(
                {
                    "rank": np.concatenate([batch["left_rank"], batch["right_rank"]]),
                    "node": np.concatenate([batch["left"], batch["right"]]),
                }
            )
            nodes = nodes.drop_duplicates().sort_values(
                ["rank", "node"], ignore_index=True
            )
            left, right = map(
                pd.Index(nodes["node"]).get_indexer, (batch["left"], batch["right"])
            )
            leader = np.arange(len(nodes))
            while (leader[left] != leader[right]).any():
                endpoint_leaders = leader[left], leader[right]
                np.minimum.at(
                    leader, np.maximum(*endpoint_leaders), np.minimum(*endpoint_leaders)
                )
                while (leader != leader[leader]).any():
                    leader = leader[leader]
            stars = (
                nodes.iloc[leader]
                .rename(columns={"node": "leader"})
                .reset_index(drop=True)
            )
            yield stars.assign(node=nodes["node"])[leader != np.arange(len(nodes))]

    ranks = {
        f"{side}_rank": F.xxhash64(side, F.lit(seed)) for side in ("left", "right")
    }
    node_type = edges.schema["left"].dataType.simpleString()
    schema = f"rank bigint, leader {node_type}, node {node_type}"
    return edges.withColumns(ranks).mapInPandas(link_to_leaders, schema)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``, identified by a representative node.

    ``edges`` has the columns ``left`` and ``right``. Each iteration ranks nodes randomly and merges
    each into its lowest-ranked known connection, which shrinks the graph by a constant factor.
    """
    merges: list[DataFrame] = []
    stars = edge_count = None
    while True:
        active_edges = edges.where(F.col("left") != F.col("right")).distinct()
        if edge_count:
            # Use fewer partitions as the graph shrinks, or adjacent edges would rarely share a batch.
            active_edges = active_edges.coalesce(
                math.ceil(edge_count / _MIN_EDGES_PER_TASK)
            )
        previous_stars = stars
        stars, edge_count = stored_with_count(
            _contract_to_stars(active_edges, seed=len(merges)), F.count("*")
        )
        if previous_stars is not None:
            drop_working_table(previous_stars)
        if not edge_count:
            drop_working_table(stars)
            break
        min_rank_leader = F.min(F.struct("rank", "leader"))["leader"].alias("leader")
        merges.append(stored(stars.groupBy("node").agg(min_rank_leader)))
        edges = stars.selectExpr("node AS left", "leader AS right")
        edges = _relabel_nodes(
            _relabel_nodes(edges, "left", merges[-1]), "right", merges[-1]
        )

    # Later merges are smaller, so compose them in reverse before joining to the full node set.
    final_leaders = None
    for leaders in reversed(merges):
        final_leaders = (
            leaders
            if final_leaders is None
            else _compose_merges(leaders, final_leaders)
        )
    components = nodes.select("node", F.col("node").alias("component"))
    if final_leaders is not None:
        components = _relabel_nodes(components, "component", final_leaders)
    return components.select("node", "component")


def _compose_merges(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compose two stored node-to-leader mappings in order, then drop both input tables."""
    leaders = stored(
        later.unionByName(_relabel_nodes(earlier, "leader", later)).distinct()
    )
    drop_working_table(earlier)
    drop_working_table(later)
    return leaders


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each ``node``'s ``degree`` and weighted PageRank (``rank``) in an undirected graph.

    ``edges`` has one row per pair of ``left`` and ``right``, with a positive ``weight``.

    Regardless of graph size, each iteration joins ranks to edges and sums the contributions per node.
    An undirected graph has real eigenvalues, so Chebyshev acceleration (Golub and Varga, 1961) cuts
    the iterations to under a third. It stops once no rank's relative change exceeds ``tolerance``.

    Nothing is broadcast, as that would send the edges or ranks through the driver every iteration.
    """
    directed_edges = stored(
        edges.selectExpr(
            "stack(2, left, right, right, left) AS (node, target)", "weight"
        )
    )
    nodes, node_count = stored_with_count(
        directed_edges.groupBy("node").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("strength")
        ),
        F.count("*"),
    )
    transition_weight = (F.col("weight") / F.col("strength") * damping).alias("share")
    # Self-loops with a null share carry each node's prior ranks, so an iteration reads ranks once.
    self_loops = nodes.selectExpr("node", "node AS target", "double(NULL) AS share")
    out_edges = directed_edges.join(nodes.hint("merge"), "node").select(
        "node", "target", transition_weight
    )
    transitions = stored(out_edges.union(self_loops))

    # Keep the Chebyshev weight in a column so that all iterations reuse the same generated code.
    chebyshev_weight_sql = (
        f"1 / (1 - {damping**2}D * IF(max(boost) = 1, 2, max(boost)) / 4) AS boost"
    )
    ranks = nodes.selectExpr("node", "1D AS rank", "1D AS previous", "0D AS boost")
    unconverged_count = node_count
    while unconverged_count:
        previous_ranks = ranks
        for _ in range(_CHECKPOINT_INTERVAL):
            aggregated = (
                transitions.join(ranks.hint("merge"), "node")
                .groupBy("target")
                .agg(
                    F.expr(f"sum(share * rank) + {1 - damping}D AS solved"),
                    F.expr("max(IF(share IS NULL, rank, NULL)) AS rank"),
                    F.expr("max(IF(share IS NULL, previous, NULL)) AS previous"),
                    F.expr(chebyshev_weight_sql),
                )
            )
            ranks = aggregated.selectExpr(
                "target AS node",
                "previous + boost * (solved - previous) AS rank",
                "rank AS previous",
                "boost",
                f"abs(solved - rank) > {tolerance}D * abs(solved) AS unsettled",
            )
        ranks, unconverged_count = stored_with_count(ranks, F.count_if("unsettled"))
        drop_working_table(previous_ranks)
    normalized_rank = F.try_divide("rank", F.lit(node_count)).alias("rank")
    return nodes.join(ranks.hint("merge"), "node").select(
        "node", "degree", normalized_rank
    )
