from tests.brute_force import register_expected
from tests.brute_force.data import (
    ROLES,
    as_text,
    count,
    day,
    dump_json,
    group,
    drop_nulls,
    get_fields,
)

POSITION_SCHEMA = "row_id bigint, partition_id int, record_offset bigint"
IDS_SCHEMA = "correlationid string, messageid string"
PIVOT_SCHEMA = (
    "party1 string, party2 string, party_clearingdco string,"
    " party_clearingbroker1 string, party_tradesource string"
)
MISSING = object()


def get_path(value, *steps, default=None):
    for step in steps:
        if isinstance(step, int) and isinstance(value, list) and step < len(value):
            value = value[step]
        elif isinstance(value, dict) and step in value:
            value = value[step]
        else:
            return default
    return value


def get_report_path(row, *steps, default=None):
    return get_path(row.json, "eventActivityReport", *steps, default=default)


def ids(row):
    message_id = get_report_path(row, "header", "messageId", "#text")
    return get_report_path(row, "correlationId", "#text"), message_id


def parties(row):
    party_json = get_report_path(row, "party", default=[])
    items = party_json if isinstance(party_json, list) else [party_json]
    return [
        (get_path(party, "@id"), get_path(party, "partyId", "#text")) for party in items
    ]


def pivot_parties(row):
    return [
        max(
            (code for party_role, code in parties(row) if party_role == role and code),
            default=None,
        )
        for role in ROLES
    ]


def get_position(row):
    return get_fields(row, "row_id partition_id record_offset")


@register_expected(f"{POSITION_SCHEMA}, trade_msg_json string")
def trades_json_snapshot(tables):
    return (
        (*get_position(row), dump_json(row.json))
        for row in drop_nulls(tables.raw, "json")
    )


@register_expected(f"{POSITION_SCHEMA}, {IDS_SCHEMA}")
def snapshot_table(tables):
    return ((*get_position(row), *ids(row)) for row in drop_nulls(tables.raw, "json"))


@register_expected("row_id bigint, trade_msg_json string")
def xml_to_variant(tables):
    return ((row.row_id, dump_json(row.json)) for row in drop_nulls(tables.raw, "json"))


@register_expected(f"{POSITION_SCHEMA}, trade_msg string, trade_msg_json string")
def side_by_side(tables):
    return (
        (*get_position(row), row.trade_msg, as_text(row.json)) for row in tables.raw
    )


def _group_by_content(tables):
    return group(filter(parties, tables.raw), lambda row: dump_json(row.json)).values()


@register_expected(f"row_id bigint, {IDS_SCHEMA}, {PIVOT_SCHEMA}")
def party_pivot(tables):
    for rows in _group_by_content(tables):
        yield min(row.row_id for row in rows), *ids(rows[0]), *pivot_parties(rows[0])


@register_expected(f"{IDS_SCHEMA}, {PIVOT_SCHEMA}, copies bigint")
def grouped_parties(tables):
    return (
        (*ids(rows[0]), *pivot_parties(rows[0]), len(rows))
        for rows in _group_by_content(tables)
    )


@register_expected(
    "row_id bigint, event_text string, sequence_no int, as_of_date date,"
    " second_leg_id string, electronic boolean, send_to_count int"
)
def json_path_query(tables):
    def get_string(row, *steps):
        value = get_report_path(row, *steps)
        return value if isinstance(value, str) else None

    for row in drop_nulls(tables.raw, "json"):
        send_to = get_report_path(row, "header", "sendTo")
        electronic = get_string(row, "trade", "tradeHeader", "execution", "@electronic")
        yield (
            row.row_id,
            get_string(row, "originatingEvent", "#text"),
            count(get_string(row, "sequenceNumber")),
            day(get_string(row, "asOfDate")),
            get_string(row, "trade", "swap", "swapStream", 1, "@id"),
            {"true": True, "false": False}.get(electronic),
            len(send_to) if isinstance(send_to, list) else int(send_to is not None),
        )


@register_expected(
    "row_id bigint, header string, message_id_scheme string, created string"
)
def document_headers(tables):
    for row in drop_nulls(tables.raw, "json"):
        header = get_report_path(row, "header", default=MISSING)
        yield (
            row.row_id,
            None if header is MISSING else dump_json(header),
            get_path(header, "messageId", "@messageIdScheme"),
            as_text(get_path(header, "creationTimestamp")),
        )


@register_expected(f"row_id bigint, {IDS_SCHEMA}")
def document_ids(tables):
    return ((row.row_id, *ids(row)) for row in drop_nulls(tables.raw, "json"))


@register_expected("row_id bigint, position int, role string, code string")
def document_parties(tables):
    for row in tables.raw:
        for position, party in enumerate(parties(row), start=1):
            yield row.row_id, position, *party


@register_expected(f"row_id bigint, position int, {PIVOT_SCHEMA}")
def parties_by_role(tables):
    for row_id, position, party_role, code in document_parties(tables):
        yield row_id, position, *[
            code if party_role == role else None for role in ROLES
        ]


@register_expected(
    "row_id bigint, root_name string, schema_version string,"
    " murex_trade_id string, usi string, key_count int"
)
def sql_functions(tables):
    for row in tables.raw:
        root_name = row.json and next(iter(row.json))
        trade_ids = get_path(row.message, "murex_trade_id"), get_path(
            row.message, "usi"
        )
        key_count = row.message and len(row.message)
        yield row.row_id, root_name, get_path(
            row.json, root_name, "@fpmlVersion"
        ), *trade_ids, key_count
