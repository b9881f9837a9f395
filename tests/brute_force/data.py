"""An in-memory dataset with its XML documents parsed into DOM trees."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import cached_property
from types import SimpleNamespace
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

NAMESPACE = "urn:example:reporting"
IDS = "trade/tradeHeader/partyTradeIdentifier"
INFO = "trade/tradeHeader/partyTradeInformation"
LEG = "trade/swap/swapStream"
CALC = "calculationPeriodAmount/calculation"
SCHEDULE = f"{CALC}/notionalSchedule/notionalStepSchedule"
ROLES = ("party1", "party2", "clearingDCO", "clearingBroker1", "tradeSource")
MILLISECOND = timedelta(milliseconds=1)


def form(pattern, convert):
    def parse_value(text):
        try:
            return (
                convert(text)
                if text and re.fullmatch(pattern, text, re.ASCII)
                else None
            )
        except ValueError:
            return None

    return parse_value


def _parse_timestamp(text):
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


any_text = form("(?s).*", str)
count = form(r"\d{1,9}", int)
day = form(r"\d{4}-\d\d-\d\d", date.fromisoformat)
amount = form(r"-?\d{1,15}(\.\d{1,2})?", Decimal)
rate = form(r"-?\d{1,2}(\.\d{1,8})?", Decimal)
timestamp = form(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?", _parse_timestamp
)

LEG_FIELDS = {
    "start_date": ("calculationPeriodDates/effectiveDate/unadjustedDate", day),
    "end_date": ("calculationPeriodDates/terminationDate/unadjustedDate", day),
    "notional": (f"{SCHEDULE}/initialValue", amount),
    "currency": (f"{SCHEDULE}/currency", any_text),
    "fixed_rate": (f"{CALC}/fixedRateSchedule/initialValue", rate),
    "rate_index": (f"{CALC}/floatingRateCalculation/floatingRateIndex", any_text),
}
FIELDS = {
    "message_id": ("header/messageId", any_text),
    "sender": ("header/sentBy", any_text),
    "created_at": ("header/creationTimestamp", timestamp),
    "sequence_no": ("sequenceNumber", count),
    "event_name": ("originatingEvent", any_text),
    "trade_id": (f"{IDS}/tradeId tradeIdScheme urn:example:booking-id", any_text),
    "uti": (f"{IDS}/tradeId tradeIdScheme urn:example:uti", any_text),
    "prior_id": (f"{IDS}/tradeId tradeIdScheme urn:example:link-id", any_text),
    "ticket_id": (f"{IDS}/tradeId tradeIdScheme urn:example:ticket-id", any_text),
    "package_id": (f"{IDS}/tradeId tradeIdScheme urn:example:package-id", any_text),
    "usi_issuer": (f"{IDS}/issuer issuerIdScheme USINamespace", any_text),
    "clearing_status": (f"{INFO}/clearingStatus", any_text),
    "deal_date": ("trade/tradeHeader/tradeDate", day),
    "product": ("trade/swap/productType", any_text),
    **{
        name: (f"party id {role}/partyId", any_text)
        for name, role in zip(("party1", "party2", "house", "broker", "venue"), ROLES)
    },
    **{name: (f"{LEG}/{path}", parser) for name, (path, parser) in LEG_FIELDS.items()},
}
MESSAGE_FIELDS = {
    "trade_date": "created_at",
    "murex_trade_id": "trade_id",
    "usinamespace": "usi_issuer",
    "usi": "uti",
}


def group(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_fields(row, names):
    return tuple(getattr(row, name) for name in names.split())


def by(names):
    return lambda row: get_fields(row, names)


def drop_nulls(rows, names):
    return [row for row in rows if None not in get_fields(row, names)]


def byte_length(text):
    return len(text.encode()) if text else 0


def sent_time(epoch_seconds):
    if epoch_seconds is not None and 0 <= epoch_seconds < 4102444800:
        return datetime.fromtimestamp(math.floor(epoch_seconds), UTC)
    return None


def load_json(text):
    def reject_constant(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=reject_constant)


def dump_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def is_number(value):
    return type(value) in (int, float)


def as_text(value):
    return value if value is None or isinstance(value, str) else dump_json(value)


def parse(text, namespaces=True):
    try:
        document = expatbuilder.parseString(text or "", namespaces)
    except ExpatError:
        return None
    return None if document.doctype else document.documentElement


def children(element):
    return [node for node in element.childNodes if node.nodeType == node.ELEMENT_NODE]


def descendants(element):
    yield element
    for child in children(element):
        yield from descendants(child)


def attribute(element, name):
    return (
        element.getAttribute(name) if element and element.hasAttribute(name) else None
    )


def own_text(element, stop_at_child=False):
    text = ""
    for node in element.childNodes:
        if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
            text += node.data
        elif stop_at_child and node.nodeType == node.ELEMENT_NODE:
            break
    return text


def trimmed(element):
    return (own_text(element).strip(" \t\r\n") or None) if element else None


def find(element, path, namespace=NAMESPACE):
    """Return the elements matching a path whose steps are ``name`` or ``name attribute value``."""
    matches = [element]
    for step in path.split("/"):
        name, *predicate = step.split(" ")
        matches = [
            child
            for parent in matches
            for child in children(parent)
            if (child.namespaceURI, child.localName) == (namespace, name)
            and (not predicate or attribute(child, predicate[0]) == predicate[1])
        ]
    return matches


def first(element, path, namespace=NAMESPACE):
    return next(iter(find(element, path, namespace)), None)


def is_report(root, namespace=NAMESPACE):
    return bool(root) and (root.namespaceURI, root.localName) == (
        namespace,
        "eventActivityReport",
    )


def party_code(root, party_ref):
    role = attribute(party_ref, "href")
    parties = [
        p
        for p in find(root, "party")
        if role is not None and attribute(p, "id") == role
    ]
    return trimmed(
        next((code for party in parties for code in find(party, "partyId")), None)
    )


def extract_fields(element, fields=FIELDS):
    return {
        name: parser(trimmed(first(element, path)))
        for name, (path, parser) in fields.items()
    }


def to_json(element):
    value = {f"@{name}": text for name, text in element.attributes.items()}
    for name, siblings in group(children(element), lambda child: child.tagName).items():
        value[name] = (
            [to_json(child) for child in siblings]
            if siblings[1:]
            else to_json(siblings[0])
        )
    if not value:
        return trimmed(element)
    return {**value, "#text": trimmed(element)} if trimmed(element) else value


def to_message(row, namespace=NAMESPACE):
    """Extract a raw row's message, returning ``(message, rejection reason, missing key)``."""
    if row.root is None:
        return None, "null_payload" if row.trade_msg is None else "malformed", None
    if not is_report(row.root, namespace):
        return None, "wrong_root", None
    message = {}
    for key, name in MESSAGE_FIELDS.items():
        match = first(row.root, FIELDS[name][0], namespace)
        if match is None:
            return None, "missing_field", key
        message[key] = own_text(match, stop_at_child=True) or None
    for party in find(row.root, "party", namespace):
        if attribute(party, "id") is None or not children(party):
            return None, "bad_party", None
        message[attribute(party, "id")] = (
            own_text(children(party)[0], stop_at_child=True) or None
        )
    return message, None, None


def _decode_record(record):
    record.envelope = None
    try:
        value = load_json(record.record_value.decode())
        record.envelope = value if isinstance(value, dict) else None
        record.fault = "not_object" if record.envelope is None else None
    except AttributeError:
        record.fault = "null_value"
    except UnicodeDecodeError:
        record.fault = "not_utf8"
    except ValueError:
        record.fault = "not_json"
    try:
        record.key = record.record_key.decode()
    except (AttributeError, UnicodeDecodeError):
        record.key = None
    payload, raw_timestamp = map(
        (record.envelope or {}).get, ("trade_msg", "timestamp")
    )
    record.trade_msg = payload if isinstance(payload, str) else None
    record.msg_timestamp = float(raw_timestamp) if is_number(raw_timestamp) else None
    record.root = parse(record.trade_msg)
    return record


class Tables:
    """The tables of a dataset directory, plus cached derived data shared by several jobs."""

    def __init__(self, folder):
        self.folder = folder

    def rows(self, name):
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        return [SimpleNamespace(**row) for row in table.to_pylist()]

    @cached_property
    def raw(self):
        rows = self.rows("trades_stream")
        for row in rows:
            vars(row).update(row.record_metadata)
            row.sent = sent_time(row.msg_timestamp)
            row.root, row.as_written = parse(row.trade_msg), parse(
                row.trade_msg, namespaces=False
            )
            row.json = row.as_written and {
                row.as_written.tagName: to_json(row.as_written)
            }
            row.message, row.reason, row.missing_key = to_message(row)
        return rows

    @cached_property
    def reports(self):
        rows = [row for row in self.raw if is_report(row.root)]
        return [
            SimpleNamespace(**vars(row), **extract_fields(row.root)) for row in rows
        ]

    @cached_property
    def versions(self):
        """Deduplicated versions of each trade, keyed by trade id and sorted by sequence number."""
        versions_by_trade = defaultdict(list)
        reports_by_version = group(
            drop_nulls(self.reports, "trade_id sequence_no"), by("trade_id sequence_no")
        )
        for key in sorted(reports_by_version):
            version = max(reports_by_version[key], key=by("row_id"))
            version.copies = len(reports_by_version[key])
            versions_by_trade[version.trade_id].append(version)
        return versions_by_trade

    @cached_property
    def current(self):
        return [versions[-1] for versions in self.versions.values()]

    @cached_property
    def open_trades(self):
        return [trade for trade in self.current if is_open(trade)]

    @cached_property
    def deliveries(self):
        return [_decode_record(record) for record in self.rows("topic_records")]

    @cached_property
    def all_records(self):
        records_by_position = group(
            self.deliveries, by("topic partition_id record_offset")
        )
        return [duplicates[0] for duplicates in records_by_position.values()]

    @cached_property
    def records(self):
        return [
            record for record in self.all_records if record.topic == "trades_stream"
        ]

    @cached_property
    def landed(self):
        return drop_nulls(self.records, "envelope")

    @cached_property
    def stored(self):
        rows = self.rows("stored_messages")
        for row in rows:
            try:
                row.values = {
                    key: as_text(value) for key, value in load_json(row.message).items()
                }
            except (AttributeError, TypeError, ValueError):
                row.values = {}
        return rows

    @cached_property
    def runs(self):
        return list({run.run_id: run for run in self.rows("task_runs")}.values())

    @cached_property
    def directory(self):
        return {party.party_code: party for party in self.rows("party_directory")}


def is_open(report):
    return report.clearing_status == "Cleared" and report.event_name != "Ended"


def years(report):
    if report.start_date and report.end_date:
        return (report.end_date - report.start_date).days / 365.25
    return None


def notional_sum(reports):
    return sum((report.notional or 0 for report in reports), Decimal(0))
