from collections import Counter

from tests.brute_force import register_expected
from tests.brute_force.data import (
    FIELDS,
    ROLES,
    attribute,
    by,
    children,
    descendants,
    first,
    group,
    drop_nulls,
    trimmed,
)
from tests.brute_force.documents import pivot_parties

KEY_FIELDS = (
    "message_id created_at sequence_no trade_id uti party1 party2 notional end_date"
)


@register_expected(
    "sender string, field_name string, absent_count bigint,"
    " empty_count bigint, invalid_count bigint, valid_count bigint"
)
def field_quality(tables):
    for (sender,), reports in group(tables.reports, by("sender")).items():
        for name in KEY_FIELDS.split():
            counts = [0, 0, 0, 0]
            for report in reports:
                element = first(report.root, FIELDS[name][0])
                parse_stages = (element, trimmed(element), getattr(report, name))
                counts[sum(stage is not None for stage in parse_stages)] += 1
            yield sender, name, *counts


@register_expected("row_id bigint, problem string, xml_id string, occurrences int")
def reference_integrity(tables):
    for row in drop_nulls(tables.raw, "as_written"):
        elements = list(descendants(row.as_written))
        ids, hrefs = (
            Counter(
                attribute(element, name)
                for element in elements
                if element.hasAttribute(name)
            )
            for name in ("id", "href")
        )
        yield from (
            (row.row_id, "repeated", *item) for item in ids.items() if item[1] > 1
        )
        yield from (
            (row.row_id, "dangling", *item)
            for item in hrefs.items()
            if item[0] not in ids
        )


def _canonicalize(element):
    xmlns_uri = "http://www.w3.org/2000/xmlns/"
    attributes = frozenset(
        attr for attr in element.attributes.itemsNS() if attr[0][0] != xmlns_uri
    )
    canonical_children = tuple(map(_canonicalize, children(element)))
    return (
        element.namespaceURI,
        element.localName,
        trimmed(element),
        attributes,
        canonical_children,
    )


@register_expected(
    "first_row_id bigint, last_row_id bigint, copies bigint, spellings bigint"
)
def duplicate_documents(tables):
    for rows in group(
        drop_nulls(tables.raw, "root"), lambda row: _canonicalize(row.root)
    ).values():
        if len(rows) > 1:
            row_ids = [row.row_id for row in rows]
            yield min(row_ids), max(row_ids), len(rows), len(
                {row.trade_msg for row in rows}
            )


@register_expected(
    "row_id bigint, party_role string, pivot_value string, parsed_value string"
)
def route_disagreements(tables):
    for row in drop_nulls(tables.raw, "message"):
        for role, pivot_value in zip(ROLES, pivot_parties(row)):
            if pivot_value != row.message.get(role):
                yield row.row_id, role, pivot_value, row.message.get(role)
