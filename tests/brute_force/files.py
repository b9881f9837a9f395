import hashlib
import re
from types import SimpleNamespace

from tests.brute_force import register_expected
from tests.brute_force.data import (
    attribute,
    by,
    children,
    group,
    drop_nulls,
    own_text,
    parse,
    get_fields,
)
from tests.brute_force.messages import (
    EXPORT_SCHEMA,
    EXPORT_KEYS,
    TRADE_SCHEMA,
    TRADE_KEYS,
)

COLUMNS = [key.lower() for key in EXPORT_KEYS]


def exportable(text):
    def is_valid_xml_char(char):
        return char in "\t\n\r" or (char >= " " and char not in "\ufffe\uffff")

    return text and "".join(filter(is_valid_xml_char, text))


@register_expected(", ".join(f"{key.upper()} string" for key in EXPORT_KEYS))
def export_columns(tables):
    return (tuple(map(row.values.get, EXPORT_KEYS)) for row in tables.stored)


@register_expected(EXPORT_SCHEMA)
def xml_export_attributes(tables):
    return (tuple(map(exportable, row)) for row in export_columns(tables))


@register_expected(EXPORT_SCHEMA)
def export_job(tables):
    return (
        tuple(text or None for text in row) for row in xml_export_attributes(tables)
    )


@register_expected(EXPORT_SCHEMA)
def republished_export(tables):
    return export_job(tables)


@register_expected(f"stored_id string, {TRADE_SCHEMA}")
def xml_export_elements(tables):
    for row in tables.stored:
        yield str(row.stored_id), *[
            exportable(row.values.get(key)) or None for key in TRADE_KEYS
        ]


def broker_stats(tables):
    messages = [row.values for row in tables.stored]
    for broker, rows in group(
        messages, lambda row: row.get("clearingBroker1") or None
    ).items():
        trade_ids, dates = (
            {text for row in rows if (text := exportable(row.get(key)))}
            for key in ("murex_trade_id", "trade_date")
        )
        yield broker, len(rows), len(trade_ids), min(dates, default=None), max(
            dates, default=None
        )


@register_expected("file_name string, size_bytes bigint, content_md5 string")
def stage_list(tables):
    for (name,), uploads in group(tables.rows("staged_files"), by("file_name")).items():
        if len(name) <= 100 and re.fullmatch(r"[a-zA-Z\d][\w.-]*", name, re.ASCII):
            content = max(uploads, key=by("uploaded_at file_id")).file_text.encode()
            yield name, len(content), hashlib.md5(content).hexdigest()


def _statement_rows(tables):
    def find_children(parent, name):
        return [child for child in children(parent) if child.tagName == name]

    def get_field_value(row, name):
        elements = find_children(row, name)
        return (own_text(elements[0]) if elements else attribute(row, name)) or None

    for upload in tables.rows("staged_files"):
        root = parse(upload.file_text, namespaces=False)
        if root and root.tagName == "data":
            for position, row in enumerate(find_children(root, "row"), start=1):
                values = {
                    column: get_field_value(row, column.upper()) for column in COLUMNS
                }
                yield SimpleNamespace(**vars(upload), row_position=position, **values)


def _statement_rows_by_trade(tables):
    rows = sorted(_statement_rows(tables), key=by("uploaded_at file_id row_position"))
    return group(drop_nulls(rows, "murex_trade_id"), lambda row: row.murex_trade_id)


@register_expected(f"file_id bigint, row_position int, {EXPORT_SCHEMA}")
def xml_file_scan(tables):
    return map(
        by(" ".join(["file_id", "row_position", *COLUMNS])), _statement_rows(tables)
    )


@register_expected(
    "murex_trade_id string, file_id bigint, party1 string, party2 string,"
    " usi string, times_listed bigint"
)
def stream_staged_upsert(tables):
    for rows in _statement_rows_by_trade(tables).values():
        yield *get_fields(rows[-1], "murex_trade_id file_id party1 party2 usi"), len(
            rows
        )


@register_expected(
    "trade_id string, outcome string, differences string, file_id bigint, row_id bigint"
)
def staged_reconcile(tables):
    latest_file_rows = {
        trade_id: rows[-1]
        for trade_id, rows in _statement_rows_by_trade(tables).items()
    }
    columns = "clearingdco party1 party2 tradesource usi"
    for report in tables.current:
        row = latest_file_rows.pop(report.trade_id, None)
        if row is None:
            yield report.trade_id, "only_report", None, None, report.row_id
            continue
        comparisons = zip(
            columns.split(),
            get_fields(row, columns),
            get_fields(report, "house party1 party2 venue uti"),
        )
        differences = (
            ",".join(column for column, left, right in comparisons if left != right)
            or None
        )
        outcome = "break" if differences else "match"
        yield report.trade_id, outcome, differences, row.file_id, report.row_id
    for trade_id, row in latest_file_rows.items():
        yield trade_id, "only_file", None, row.file_id, None
