"""Graph analysis of trades and parties: lineage, deal groups, ownership and counterparties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.graphs import (
    find_roots,
    connected_components,
    page_rank,
    aggregate_subtrees,
)
from tradeloom.operators.joins import with_group_aggregates
from tradeloom.operators.ordering import top_n_per_key
from tradeloom.operators.reports import STATUS_FIELDS, decimal_sum, is_open
from tradeloom.sources.workspace import materialize, stored

LINEAGE_FIELDS = ("prior_id",)
DEAL_FIELDS = ("prior_id", "ticket_id", "package_id")
OWNERSHIP_FIELDS = (*STATUS_FIELDS, "party1", "currency", "notional")
COUNTERPARTY_COLUMNS = ("murex_trade_id", "party1", "party2")


def _build_replacement_edges(trades: DataFrame) -> DataFrame:
    """Build an edge from each trade to the trade it replaced, skipping unknown prior IDs."""
    known_ids = trades.select(F.col("trade_id").alias("prior_id"))
    edges = trades.select("trade_id", "prior_id").join(
        known_ids, "prior_id", "left_semi"
    )
    return edges.select("trade_id", "prior_id")


def trace_trade_lineage(trades: DataFrame) -> DataFrame:
    """Trace each current report back through ``prior_id`` to the original trade.

    ``outcome`` is ``complete``, ``broken`` (the chain ends at an unknown prior ID) or ``cycle``.
    """
    trades = stored(trades.select("trade_id", "prior_id"))
    roots = find_roots(stored(_build_replacement_edges(trades).toDF("node", "parent")))
    has_parent = F.col("node").isNotNull()
    lineage = trades.join(roots, F.col("trade_id") == F.col("node"), "left").select(
        "trade_id",
        F.when(has_parent, F.col("end"))
        .otherwise(F.col("trade_id"))
        .alias("origin_id"),
        F.when(has_parent, F.col("hops")).otherwise(0).cast("int").alias("hops"),
    )
    outcome = (
        F.when(F.col("origin_id").isNull(), "cycle")
        .when(F.col("prior_id").isNull(), "complete")
        .otherwise("broken")
    )
    origins = trades.dropna().withColumnRenamed("trade_id", "origin_id")
    return lineage.join(origins, "origin_id", "left").select(
        "trade_id", outcome.alias("outcome"), "origin_id", "hops"
    )


def find_deal_groups(trades: DataFrame) -> DataFrame:
    """Group current reports into connected components by ticket, package or replacement."""
    trades = stored(trades.select("trade_id", *DEAL_FIELDS))
    # Link trades that share an identifier to their lowest trade ID to avoid pairwise edges.
    unpivoted = trades.unpivot(
        "trade_id", ["ticket_id", "package_id"], "kind", "tag"
    ).dropna()
    min_ids = with_group_aggregates(
        unpivoted, ["kind", "tag"], F.min("trade_id").alias("first_id")
    )
    edges = (
        min_ids.select("trade_id", "first_id")
        .union(_build_replacement_edges(trades))
        .toDF("left", "right")
    )

    components = connected_components(trades.select("trade_id").toDF("node"), edges)
    aggregates = [F.min("node").alias("group_id"), F.count("*").alias("group_size")]
    grouped = with_group_aggregates(materialize(components), ["component"], *aggregates)
    return grouped.select(F.col("node").alias("trade_id"), "group_id", "group_size")


def compute_ownership_totals(trades: DataFrame, directory: DataFrame) -> DataFrame:
    """Roll up open trades and notional by currency over the directory's ownership hierarchy."""
    party_codes = directory.select("party_code")
    direct_totals = stored(
        trades.where(is_open() & F.col("currency").isNotNull())
        .groupBy(F.col("party1").alias("node"), "currency")
        .agg(
            F.count("*").alias("open_trades"),
            decimal_sum(F.zeroifnull("notional")).alias("open_notional"),
        )
        .join(party_codes.toDF("node"), "node", "left_semi")
    )
    hierarchy = directory.selectExpr("party_code AS node", "parent_code AS parent")
    edges = hierarchy.join(party_codes.toDF("parent"), "parent", "left_semi")
    totals = aggregate_subtrees(
        edges, direct_totals, ["currency"], ["open_trades", "open_notional"]
    )
    direct_counts = direct_totals.select(
        "node", "currency", F.col("open_trades").alias("own_trades")
    )
    return totals.join(direct_counts, ["node", "currency"], "left").select(
        F.col("node").alias("party_code"),
        "currency",
        "open_trades",
        F.zeroifnull("own_trades").alias("own_trades"),
        "open_notional",
    )


def _select_trade_parties(trades: DataFrame) -> DataFrame:
    return trades.select(*COUNTERPARTY_COLUMNS).dropna()


def get_top_counterparties(trades: DataFrame, n: int = 3) -> DataFrame:
    """Return each portfolio's top ``n`` counterparties by distinct trades, with their share."""
    pairs = materialize(
        _select_trade_parties(trades)
        .groupBy("party1", "party2")
        .agg(F.count_distinct("murex_trade_id").alias("trade_count"))
    )
    totals = pairs.groupBy("party1").agg(F.sum("trade_count").alias("total"))
    ranked = top_n_per_key(
        pairs, ["party1"], [F.desc("trade_count"), F.asc("party2")], n, "place"
    )
    share = (F.col("trade_count") / F.col("total")).alias("trade_share")
    return ranked.join(totals, "party1").select(
        "party1", "place", "party2", "trade_count", share
    )


def compute_party_centrality(trades: DataFrame) -> DataFrame:
    """Compute each party's PageRank in the counterparty graph, weighting edges by trade count."""
    party_cols = ("party1", "party2")
    edges = (
        _select_trade_parties(trades)
        .where(F.col("party1") != F.col("party2"))
        .groupBy(
            F.least(*party_cols).alias("left"), F.greatest(*party_cols).alias("right")
        )
        .agg(F.count_distinct("murex_trade_id").alias("weight"))
    )
    return page_rank(edges).toDF("party_code", "counterparties", "centrality")
