"""Check that approximate jobs stay within their error bounds relative to exact results."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql import functions as F

from tests.brute_force.data import MILLISECOND, group, drop_nulls
from tests.brute_force.shredding import nodes_by_path
from tests.support import collect_rows
from tradeloom.operators import sketches
from tradeloom.plans import shredding, trades


def assert_distinct_estimates(result, values_by_key):
    rows = {row[:-2]: row[-2:] for row in collect_rows(result)}
    assert rows.keys() == values_by_key.keys()
    for key, (count, estimate) in rows.items():
        num_distinct = len(set(values_by_key[key]))
        assert count == len(values_by_key[key])
        assert 1 <= estimate <= count and abs(estimate - num_distinct) <= max(
            2, 0.05 * num_distinct
        )


def test_distinct_trades(spark, tables):
    trade_ids_by_key = {}
    for message in (row.values for row in tables.stored):
        date_match = re.match(
            r"\d{4}-\d\d-\d\d", message.get("trade_date") or "", re.ASCII
        )
        if date_match and message.get("murex_trade_id") is not None:
            for period in (date_match[0], "all"):
                key = message.get("tradeSource"), period
                trade_ids_by_key.setdefault(key, []).append(message["murex_trade_id"])
    assert_distinct_estimates(
        trades.approx_distinct_trades(spark, tables.folder), trade_ids_by_key
    )


def test_path_cardinality(spark, tables):
    path_nodes = nodes_by_path(tables).items()
    texts = {
        (path,): [n[1] for n in nodes if n[1]]
        for path, nodes in path_nodes
        if "@" not in path
    }
    result = shredding.approx_path_cardinality(spark, tables.folder)
    assert_distinct_estimates(
        result, {key: values for key, values in texts.items() if values}
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    messages_df = spark.range(600_000).selectExpr(
        "'VENUE' AS tradesource",
        "concat('2025-03-0', id div 200000 + 1) AS trade_date",
        "string(id % 300000) AS murex_trade_id",
    )
    sketches_df = sketches.build_daily_trade_sketches(messages_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 20_000
    for _, day, _, estimate in collect_rows(
        sketches.estimate_distinct_trades(sketches_df)
    ):
        assert abs(estimate / (300_000 if day == "all" else 200_000) - 1) < 0.05


def test_delay_quantiles(spark, tables):
    reports_by_venue = group(
        drop_nulls(tables.reports, "created_at create_time"),
        lambda report: report.venue,
    )
    rows = collect_rows(trades.approx_delay_quantiles(spark, tables.folder))
    assert Counter(row[0] for row in rows) == Counter(reports_by_venue.keys())
    for venue, count, min_delay, *quantiles, max_delay in rows:
        delays = sorted(
            (r.create_time - r.created_at) // MILLISECOND
            for r in reports_by_venue[venue]
        )
        assert (count, min_delay, max_delay) == (len(delays), delays[0], delays[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(delays, value) + 1, bisect_right(delays, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )


def assert_heavy_hitters(result, counts):
    total = counts.total()
    actual = {
        (left, right): (estimate, n)
        for left, right, estimate, n in collect_rows(result)
    }
    assert actual.keys() >= {
        pair for pair, count in counts.items() if count >= 0.001 * total
    }
    for pair, (estimate, reported_total) in actual.items():
        assert reported_total == total and counts[pair] >= 0.0005 * total
        assert abs(estimate - counts[pair]) <= 0.0005 * total


def test_frequent_pairs(spark, tables):
    pairs = [
        (row.values.get("party1"), row.values.get("party2")) for row in tables.stored
    ]
    counts = Counter(pair for pair in pairs if None not in pair)
    assert_heavy_hitters(trades.approx_frequent_pairs(spark, tables.folder), counts)


def test_early_frequent_pairs_are_not_evicted_by_rare_pairs(spark):
    """The first 600 pairs each account for exactly 0.1% of rows; all other pairs occur once."""
    messages_df = spark.range(1_000_000, numPartitions=2).selectExpr(
        "'A' AS party1", "string(IF(id < 600000, id div 1000, id)) AS party2"
    )
    counts = Counter(
        ("A", str(n // 1000 if n < 600_000 else n)) for n in range(1_000_000)
    )
    assert_heavy_hitters(sketches.find_frequent_pairs(messages_df), counts)
