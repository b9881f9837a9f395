from collections import Counter, defaultdict
from decimal import Decimal
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from tests.brute_force import register_expected
from tests.brute_force.data import (
    MILLISECOND,
    by,
    extract_fields,
    group,
    drop_nulls,
    is_open,
    is_report,
    notional_sum,
    get_fields,
)
from tests.brute_force.shredding import legs
from tests.support import Approx


@register_expected(
    "trade_id string, merge_action string, sequence_no int, event_name string,"
    " clearing_status string, party1 string, party2 string, notional decimal(17,2), currency string"
)
def trade_state_merge(tables):
    state = {report.trade_id: ("kept", report) for report in tables.current}
    records = [record for record in tables.landed if is_report(record.root)]
    incoming = [
        SimpleNamespace(**vars(record), **extract_fields(record.root))
        for record in records
    ]
    for (trade_id,), reports in group(
        drop_nulls(incoming, "trade_id sequence_no"), by("trade_id")
    ).items():
        latest = max(
            reports, key=by("sequence_no create_time partition_id record_offset")
        )
        if trade_id not in state:
            state[trade_id] = "inserted", latest
        elif latest.sequence_no > state[trade_id][1].sequence_no:
            state[trade_id] = "updated", latest
    get_output_fields = by(
        "sequence_no event_name clearing_status party1 party2 notional currency"
    )
    return (
        (trade_id, action, *get_output_fields(report))
        for trade_id, (action, report) in state.items()
    )


@register_expected(
    "trade_id string, sequence_no int, row_id bigint, copies bigint, valid_from timestamp,"
    " valid_to timestamp, is_current boolean, event_name string, clearing_status string,"
    " notional decimal(17,2)"
)
def trade_version_history(tables):
    for versions in tables.versions.values():
        for version, next_version in pairwise([*versions, None]):
            yield (
                *get_fields(version, "trade_id sequence_no row_id copies created_at"),
                next_version and next_version.created_at,
                next_version is None,
                *get_fields(version, "event_name clearing_status notional"),
            )


@register_expected(
    "trade_id string, sequence_no int, field_name string,"
    " previous_sequence_no int, old_value string, new_value string"
)
def amendment_diff(tables):
    def format_value(value):
        return (
            f"{value + 0:.2f}" if isinstance(value, Decimal) else value and str(value)
        )

    fields = "party1 party2 broker clearing_status currency notional end_date"
    for trade_id, versions in tables.versions.items():
        for old, new in pairwise(versions):
            for field, before, after in zip(
                fields.split(), get_fields(old, fields), get_fields(new, fields)
            ):
                if before != after:
                    yield trade_id, new.sequence_no, field, old.sequence_no, format_value(
                        before
                    ), format_value(
                        after
                    )


@register_expected("trade_id string, gap_start int, gap_end int, missing_count int")
def sequence_gaps(tables):
    for trade_id, versions in tables.versions.items():
        for prev_seq, next_seq in pairwise(
            [0, *(version.sequence_no for version in versions)]
        ):
            if next_seq > prev_seq + 1:
                yield trade_id, prev_seq + 1, next_seq - 1, next_seq - prev_seq - 1


@register_expected(
    "trade_id string, uti string, report_count bigint, first_created timestamp, uti_count bigint"
)
def trade_id_collisions(tables):
    for reports in group(
        drop_nulls(tables.reports, "trade_id uti"), by("trade_id")
    ).values():
        reports_by_uti = group(reports, by("trade_id uti"))
        for key, uti_reports in (
            reports_by_uti.items() if len(reports_by_uti) > 1 else ()
        ):
            first_created = min(
                (row.created_at for row in drop_nulls(uti_reports, "created_at")),
                default=None,
            )
            yield *key, len(uti_reports), first_created, len(reports_by_uti)


@register_expected(
    "trade_id string, earlier_trade_id string, gap_ms bigint, party1 string, notional decimal(17,2)"
)
def double_bookings(tables):
    match_keys = "party1 party2 currency notional end_date"
    first_versions = [
        v
        for versions in tables.versions.values()
        for v in versions
        if v.sequence_no == 1
    ]
    for candidates in group(
        drop_nulls(first_versions, f"created_at {match_keys}"), by(match_keys)
    ).values():
        for earlier, later in pairwise(
            sorted(candidates, key=by("created_at trade_id"))
        ):
            if (gap := later.created_at - earlier.created_at).total_seconds() <= 600:
                shared_fields = get_fields(later, "party1 notional")
                yield later.trade_id, earlier.trade_id, gap // MILLISECOND, *shared_fields


@register_expected(
    "party_code string, counterparty_code string, currency string, leg_count bigint,"
    " pays decimal(38,2), receives decimal(38,2), net_notional decimal(38,2)"
)
def counterparty_net_notional(tables):
    flows = defaultdict(list)
    for report in tables.open_trades:
        for payer, receiver, leg in legs(report):
            required_values = (
                payer,
                receiver,
                leg["fixed_rate"],
                leg["notional"],
                leg["currency"],
            )
            if None not in required_values and payer != receiver:
                flows[payer, receiver, leg["currency"]].append((leg["notional"], 0))
                flows[receiver, payer, leg["currency"]].append((0, leg["notional"]))
    for key, amounts in flows.items():
        pays, receives = (Decimal(sum(side)) for side in zip(*amounts))
        yield *key, len(amounts), pays, receives, receives - pays


@register_expected(
    "detail_level int, currency string, deal_date date, venue string, product string,"
    " trade_count bigint, portfolio_count bigint, total_notional decimal(38,2)"
)
def activity_rollup(tables):
    dimensions = ["currency", "deal_date", "venue", "product"]
    for level in (1, 2, 3, 4):
        for key, trades in group(
            tables.current, by(" ".join(dimensions[:level]))
        ).items():
            portfolios = {trade.party1 for trade in drop_nulls(trades, "party1")}
            total = notional_sum(trades) if drop_nulls(trades, "notional") else None
            yield level, *key, *[None] * (4 - level), len(trades), len(
                portfolios
            ), total


@register_expected(
    "book_day date, currency string, open_trades bigint, open_notional decimal(38,2)"
)
def open_trades_by_day(tables):
    histories = [
        drop_nulls(versions, "created_at") for versions in tables.versions.values()
    ]
    for day in {
        version.created_at.date() for history in histories for version in history
    }:
        histories_as_of = [
            [v for v in history if v.created_at.date() <= day] for history in histories
        ]
        open_trades = [
            history[-1]
            for history in histories_as_of
            if history and is_open(history[-1])
        ]
        for key, trades in group(
            drop_nulls(open_trades, "currency"), by("currency")
        ).items():
            yield day, *key, len(trades), notional_sum(trades)


@register_expected("trade_id string, outcome string, origin_id string, hops int")
def trade_lineage(tables):
    prior_ids = dict(map(by("trade_id prior_id"), tables.current))
    for trade_id in prior_ids:
        path = [trade_id]
        while (prior_id := prior_ids[path[-1]]) in prior_ids and prior_id not in path:
            path.append(prior_id)
        if prior_id in path:
            yield trade_id, "cycle", None, None
        else:
            yield trade_id, "broken" if prior_id else "complete", path[-1], len(
                path
            ) - 1


@register_expected("trade_id string, group_id string, group_size bigint")
def linked_trade_groups(tables):
    components = {trade.trade_id: {trade.trade_id} for trade in tables.current}
    edges = [
        edge
        for edge in map(by("trade_id prior_id"), tables.current)
        if edge[1] in components
    ]
    for link_key in ("ticket_id", "package_id"):
        for linked_trades in group(
            drop_nulls(tables.current, link_key), by(link_key)
        ).values():
            edges += pairwise(trade.trade_id for trade in linked_trades)
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return (
        (trade_id, min(component), len(component))
        for trade_id, component in components.items()
    )


@register_expected(
    "party_code string, currency string, open_trades bigint,"
    " own_trades bigint, open_notional decimal(38,2)"
)
def party_group_totals(tables):
    trades_by_party_currency = defaultdict(list)
    for trade in drop_nulls(tables.open_trades, "currency"):
        code, visited = trade.party1, set()
        while code in tables.directory and code not in visited:
            visited.add(code)
            trades_by_party_currency[code, trade.currency].append(trade)
            code = tables.directory[code].parent_code
    for (code, currency), trades in trades_by_party_currency.items():
        own_trade_count = sum(trade.party1 == code for trade in trades)
        yield code, currency, len(trades), own_trade_count, notional_sum(trades)


def _party_trades(tables):
    keys = ("murex_trade_id", "party1", "party2")
    distinct_trades = {tuple(map(row.values.get, keys)) for row in tables.stored}
    return [trade for trade in distinct_trades if None not in trade]


@register_expected(
    "party1 string, place int, party2 string, trade_count bigint, trade_share double"
)
def top_counterparties(tables):
    for party1, trades in group(_party_trades(tables), lambda trade: trade[1]).items():
        counts = Counter(party2 for _, _, party2 in trades)
        ranked = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
        for rank, (party2, trade_count) in enumerate(ranked[:3], start=1):
            yield party1, rank, party2, trade_count, trade_count / len(trades)


@register_expected("party_code string, counterparties bigint, centrality double")
def party_centrality(tables):
    edges = {
        (trade_id, *sorted(pair))
        for trade_id, *pair in _party_trades(tables)
        if pair[0] != pair[1]
    }
    index = {
        party: i
        for i, party in enumerate({party for edge in edges for party in edge[1:]})
    }
    weights = np.zeros((len(index), len(index)))
    for _, left, right in edges:
        weights[index[left], index[right]] += 1
    weights += weights.T
    coefficients = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    pagerank = np.linalg.solve(coefficients, np.full(len(index), 0.15))
    for party, i in index.items():
        yield party, int(np.count_nonzero(weights[i])), Approx(
            pagerank[i] / len(index), rel=1e-7
        )
