from tests.brute_force import register_expected
from tests.brute_force.data import (
    FIELDS,
    attribute,
    byte_length,
    children,
    dump_json,
    find,
    first,
    drop_nulls,
    own_text,
    to_message,
)

PARTY_KEYS = ["clearingDCO", "party1", "party2", "tradeSource"]
EXPORT_KEYS = ["murex_trade_id", *PARTY_KEYS, "trade_date", "usi", "usinamespace"]
TRADE_KEYS = sorted(["clearingBroker1", *EXPORT_KEYS])
EXPORT_SCHEMA = ", ".join(f"{key.lower()} string" for key in EXPORT_KEYS)
TRADE_SCHEMA = ", ".join(f"{key.lower()} string" for key in TRADE_KEYS)
ENTRY_SCHEMA = "row_id bigint, message_key string, message_value string"


def _rank_by_trade_date(messages):
    """Map each ID to its rank, ordered by trade_date descending (nulls last), then by ID."""
    dates = {
        key: message.get("trade_date") for key, message in sorted(messages.items())
    }
    sorted_ids = sorted(
        dates, key=lambda key: (dates[key] is not None, dates[key]), reverse=True
    )
    return {key: rank for rank, key in enumerate(sorted_ids, start=1)}


@register_expected(f"stored_id bigint, {TRADE_SCHEMA}")
def stored_trades(tables):
    return ((row.stored_id, *map(row.values.get, TRADE_KEYS)) for row in tables.stored)


@register_expected(f"stored_id bigint, {TRADE_SCHEMA}")
def derived_table(tables):
    return stored_trades(tables)


@register_expected(f"stored_id bigint, {TRADE_SCHEMA}")
def stored_trades_newest_first(tables):
    ranks = _rank_by_trade_date({row.stored_id: row.values for row in tables.stored})
    return sorted(stored_trades(tables), key=lambda row: ranks[row[0]])


@register_expected(f"row_id bigint, sort_position bigint, {TRADE_SCHEMA}")
def trades_newest_first(tables):
    messages = {row.row_id: row.message for row in drop_nulls(tables.raw, "message")}
    for row_id, rank in _rank_by_trade_date(messages).items():
        yield row_id, rank, *map(messages[row_id].get, TRADE_KEYS)


@register_expected(
    "stored_id bigint, sort_position bigint, trade_date string, message string"
)
def messages_newest_first(tables):
    rows = {row.stored_id: row for row in tables.stored}
    for key, rank in _rank_by_trade_date(
        {key: row.values for key, row in rows.items()}
    ).items():
        yield key, rank, rows[key].values.get("trade_date"), rows[key].message


@register_expected("row_id bigint, message string")
def parsed_messages_newest_first(tables):
    messages = {row.row_id: row.message for row in drop_nulls(tables.raw, "message")}
    return (
        (row_id, dump_json(messages[row_id]))
        for row_id in _rank_by_trade_date(messages)
    )


def _raw_text(element):
    return element and (own_text(element, stop_at_child=True) or None)


@register_expected("row_id bigint, trade_date string")
def creation_texts(tables):
    for report in tables.reports:
        yield report.row_id, _raw_text(first(report.root, "header/creationTimestamp"))


@register_expected(
    "row_id bigint, murex_trade_id string, usinamespace string, usi string"
)
def identifier_texts(tables):
    paths = [FIELDS[name][0] for name in ("trade_id", "usi_issuer", "uti")]
    for report in tables.reports:
        yield report.row_id, *[_raw_text(first(report.root, path)) for path in paths]


@register_expected("row_id bigint, party_role string, party_text string")
def party_texts(tables):
    for report in tables.reports:
        parties = find(report.root, "party")
        if all(party.hasAttribute("id") and children(party) for party in parties):
            text_by_role = {
                attribute(party, "id"): _raw_text(children(party)[0])
                for party in parties
            }
            yield from ((report.row_id, *entry) for entry in text_by_role.items())


@register_expected(ENTRY_SCHEMA)
def trade_messages(tables):
    for row in drop_nulls(tables.raw, "message"):
        yield from ((row.row_id, *entry) for entry in row.message.items())


@register_expected(ENTRY_SCHEMA)
def insert_messages(tables):
    return trade_messages(tables)


@register_expected(ENTRY_SCHEMA)
def incremental_parse(tables):
    return trade_messages(tables)


@register_expected("moment string, messages bigint, runs_logged bigint")
def idle_parse(tables):
    message_count = len(drop_nulls(tables.raw, "message"))
    return [("after_load", message_count, 1), ("after_idle_run", message_count, 1)]


@register_expected(
    "row_id bigint, reason string, missing_key string, payload_bytes int"
)
def parse_quarantine(tables):
    for row in drop_nulls(tables.raw, "reason"):
        payload_bytes = None if row.trade_msg is None else byte_length(row.trade_msg)
        yield row.row_id, row.reason, row.missing_key, payload_bytes


@register_expected(
    "row_id bigint, recovered boolean, murex_trade_id string, usi string, party1 string"
)
def quarantine_replay(tables):
    for row in drop_nulls(tables.raw, "reason"):
        message = to_message(row, "urn:example:reporting-old")[0] or {}
        yield row.row_id, bool(message), *map(
            message.get, ("murex_trade_id", "usi", "party1")
        )


@register_expected(EXPORT_SCHEMA)
def topic_to_export(tables):
    for record in tables.landed:
        if message := to_message(record)[0]:
            yield tuple(map(message.get, EXPORT_KEYS))


@register_expected("layer string, row_count bigint")
def layer_counts(tables):
    message_count = len(list(topic_to_export(tables)))
    return {
        "delivered": sum(
            record.topic == "trades_stream" for record in tables.deliveries
        ),
        "records": len(tables.records),
        "bad_envelopes": len(tables.records) - len(tables.landed),
        "raw": len(tables.landed),
        "bad_documents": len(tables.landed) - message_count,
        "messages": message_count,
        "derived": message_count,
    }.items()
