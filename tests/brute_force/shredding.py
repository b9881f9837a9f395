from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

from tests.brute_force import register_expected
from tests.brute_force.data import (
    FIELDS,
    IDS,
    INFO,
    LEG,
    LEG_FIELDS,
    SCHEDULE,
    amount,
    attribute,
    by,
    children,
    day,
    extract_fields,
    find,
    first,
    group,
    drop_nulls,
    party_code,
    trimmed,
)


@register_expected(
    "row_id bigint, arrived_at timestamp, message_id string, sender string, created_at timestamp,"
    " sequence_no int, event_name string, trade_id string, uti string, prior_id string,"
    " ticket_id string, package_id string, usi_issuer string, clearing_status string,"
    " deal_date date, product string, party1 string, party2 string, house string, broker string,"
    " venue string, start_date date, end_date date, notional decimal(17,2), currency string,"
    " fixed_rate decimal(10,8), rate_index string"
)
def report_table(tables):
    return map(by(" ".join(["row_id", "create_time", *FIELDS])), tables.reports)


@register_expected(
    "row_id bigint, field_name string, match_count int, first_text string, last_text string"
)
def xml_field_extract(tables):
    paths = {
        "send_to": "header/sendTo",
        "contract": f"{IDS}/tradeId tradeIdScheme urn:example:contract-id",
        "regime": f"{INFO}/reportingRegime/name",
        "note": "trade/tradeHeader/note",
        "agent": "party id agent/partyId",
    }
    for report in tables.reports:
        for name, path in paths.items():
            texts = [trimmed(match) for match in find(report.root, path)]
            yield report.row_id, name, len(texts), (texts or [None])[0], (
                texts or [None]
            )[-1]


@register_expected(
    "row_id bigint, party_position int, trade_id string, party_role string,"
    " party_code string, party_name string, code_scheme string"
)
def party_flatten(tables):
    for report in tables.reports:
        for position, party in enumerate(find(report.root, "party"), start=1):
            code = first(party, "partyId")
            name = first(party, "partyName")
            party_fields = (
                trimmed(code),
                trimmed(name),
                attribute(code, "partyIdScheme"),
            )
            yield report.row_id, position, report.trade_id, attribute(
                party, "id"
            ), *party_fields


def legs(report):
    for leg in find(report.root, LEG):
        party_refs = first(leg, "payerPartyReference"), first(
            leg, "receiverPartyReference"
        )
        yield *[party_code(report.root, ref) for ref in party_refs], extract_fields(
            leg, LEG_FIELDS
        )


@register_expected(
    "row_id bigint, leg_position int, trade_id string, payer string, receiver string,"
    " start_date date, end_date date, notional decimal(17,2), currency string,"
    " fixed_rate decimal(10,8), rate_index string"
)
def swap_legs(tables):
    for report in tables.reports:
        for position, (payer, receiver, fields) in enumerate(legs(report), start=1):
            yield report.row_id, position, report.trade_id, payer, receiver, *fields.values()


@register_expected(
    "trade_id string, id_scheme string, id_value string, issuer string,"
    " report_count bigint, first_row_id bigint"
)
def trade_identifiers(tables):
    row_ids_by_identifier = defaultdict(set)
    for report in drop_nulls(tables.reports, "trade_id"):
        for block in find(report.root, IDS):
            issuer = trimmed(first(block, "issuer"))
            for element in filter(trimmed, find(block, "tradeId")):
                key = (
                    report.trade_id,
                    attribute(element, "tradeIdScheme"),
                    trimmed(element),
                    issuer,
                )
                row_ids_by_identifier[key].add(report.row_id)
    return (
        (*key, len(row_ids), min(row_ids))
        for key, row_ids in row_ids_by_identifier.items()
    )


@register_expected(
    "party_code string, regime string, supervisor string, trade_count bigint"
)
def reporting_regimes(tables):
    trade_ids = defaultdict(set)
    for report in tables.current:
        for block in find(report.root, INFO):
            code = party_code(report.root, first(block, "partyReference"))
            for regime in find(block, "reportingRegime"):
                for supervisor in find(
                    regime, "supervisorRegistration/supervisoryBody"
                ) or [None]:
                    trade_ids[
                        code, trimmed(first(regime, "name")), trimmed(supervisor)
                    ].add(report.trade_id)
    return ((*key, len(ids)) for key, ids in trade_ids.items())


@register_expected(
    "trade_id string, leg_position int, period_start date, period_end date,"
    " notional decimal(17,2), notional_change decimal(18,2)"
)
def notional_steps(tables):
    for report in tables.current:
        for position, leg in enumerate(find(report.root, LEG), start=1):
            steps = [
                (
                    day(trimmed(first(step, "stepDate"))),
                    amount(trimmed(first(step, "stepValue"))),
                )
                for step in find(leg, f"{SCHEDULE}/step")
            ]
            notional_by_date = dict(step for step in steps if None not in step)
            fields = extract_fields(leg, LEG_FIELDS)
            prev_notional = fields["notional"]
            for start, end in pairwise([*sorted(notional_by_date), fields["end_date"]]):
                change = (
                    None
                    if prev_notional is None
                    else notional_by_date[start] - prev_notional
                )
                yield report.trade_id, position, start, end, notional_by_date[
                    start
                ], change
                prev_notional = notional_by_date[start]


def _attributes(element):
    return [
        item for item in element.attributes.items() if item[0].split(":")[0] != "xmlns"
    ]


@register_expected("row_id bigint, node_path string, node_value string")
def xml_node_table(tables):
    def flatten_elements(siblings, parent_path):
        for name, elements in group(siblings, lambda element: element.tagName).items():
            for position, element in enumerate(elements, start=1):
                path = f"{parent_path}/{name}[{position}]"
                if trimmed(element):
                    yield path, trimmed(element)
                yield from (
                    (f"{path}/@{key}", text) for key, text in _attributes(element)
                )
                yield from flatten_elements(children(element), path)

    for row in drop_nulls(tables.raw, "as_written"):
        yield from (
            (row.row_id, *entry) for entry in flatten_elements([row.as_written], "")
        )


def nodes(element, parent_path=""):
    """Yield (path, value, parent) for every element and attribute in the subtree."""
    path = f"{parent_path}/{element.tagName.split(':')[-1]}"
    yield path, trimmed(element) or "", element.parentNode
    for name, text in _attributes(element):
        yield f"{path}/@{name.split(':')[-1]}", text, element
    for child in children(element):
        yield from nodes(child, path)


def nodes_by_path(tables):
    documents = drop_nulls(tables.raw, "as_written")
    all_nodes = [
        (*node, row.row_id) for row in documents for node in nodes(row.as_written)
    ]
    return group(all_nodes, lambda node: node[0])


@register_expected(
    "node_path string, document_count bigint, node_count bigint,"
    " max_per_parent int, filled_count bigint, max_length int"
)
def xml_path_profile(tables):
    for path, path_nodes in nodes_by_path(tables).items():
        _, values, parents, row_ids = zip(*path_nodes)
        max_per_parent = max(Counter(map(id, parents)).values())
        filled_count = sum(map(bool, values))
        max_length = max(map(len, values))
        yield path, len(set(row_ids)), len(
            path_nodes
        ), max_per_parent, filled_count, max_length


@register_expected(
    "venue string, week_start date, node_path string, drift string, report_count bigint"
)
def xml_schema_drift(tables):
    reports_by_venue = group(
        drop_nulls(tables.reports, "venue create_time"), by("venue")
    )
    for (venue,), reports in reports_by_venue.items():
        paths_by_week = defaultdict(Counter)
        for report in reports:
            week_start = report.create_time.date() - timedelta(
                days=report.create_time.weekday()
            )
            paths_by_week[week_start].update(
                {path for path, _, _ in nodes(report.root) if "@" not in path}
            )
        for prev_week, week in pairwise(sorted(paths_by_week)):
            for drift, present_week, absent_week in (
                ("added", week, prev_week),
                ("dropped", prev_week, week),
            ):
                for path in (
                    paths_by_week[present_week].keys()
                    - paths_by_week[absent_week].keys()
                ):
                    yield venue, week, path, drift, paths_by_week[present_week][path]
