"""Test data builders. All trades, parties and identifiers here are synthetic."""

import json
import pathlib
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeloom.sources import schemas

NAMESPACE = "urn:example:reporting"
START = datetime(2025, 3, 10, 9, tzinfo=UTC)
REPORT_XSD = pathlib.Path(__file__).with_name("report.xsd").read_text(encoding="utf-8")


def time_at(seconds):
    """Return the timestamp the given number of seconds after ``START``."""
    return START + timedelta(seconds=seconds)


def element(name, content, **attributes):
    """Wrap serialized XML content in an element, or return an empty string if it is None."""
    attrs_xml = "".join(
        f' {key}="{value}"' for key, value in attributes.items() if value is not None
    )
    return "" if content is None else f"<{name}{attrs_xml}>{content}</{name}>"


def nest_in_path(path, content):
    if content is None:
        return ""
    for name in reversed(path.split("/")):
        content = element(name, content)
    return content


def party(role, party_id):
    id_element = element("partyId", party_id, partyIdScheme="urn:example:party")
    return element("party", id_element or None, id=role)


def leg(
    payer="party1",
    receiver="party2",
    start="2025-03-12",
    end="2030-03-12",
    notional="1000000.00",
    currency="EUR",
    rate="0.025",
    steps=(),
    frequency=None,
    day_count=None,
):
    schedule = element("initialValue", notional) + element("currency", currency)
    for day, value in steps:
        schedule += element(
            "step", element("stepDate", day) + element("stepValue", value)
        )
    pricing = nest_in_path("fixedRateSchedule/initialValue", rate)
    pricing = pricing or nest_in_path(
        "floatingRateCalculation/floatingRateIndex", "EUR-INDEX"
    )
    dates = nest_in_path("effectiveDate/unadjustedDate", start)
    dates += nest_in_path("terminationDate/unadjustedDate", end)
    calculation = (
        nest_in_path("notionalSchedule/notionalStepSchedule", schedule) + pricing
    )
    calculation += element("dayCountFraction", day_count)
    interval = frequency and "".join(
        map(element, ("periodMultiplier", "period"), frequency)
    )
    return element(
        "swapStream",
        element("payerPartyReference", "", href=payer)
        + element("receiverPartyReference", "", href=receiver)
        + element("calculationPeriodDates", dates)
        + nest_in_path("paymentDates/paymentFrequency", interval)
        + nest_in_path("calculationPeriodAmount/calculation", calculation),
    )


def report(
    trade_id="T1",
    sequence=1,
    *,
    created=START,
    event="Booked",
    status="Cleared",
    party1="FUND-A",
    party2="BANK-B",
    broker="BROKER-C",
    venue="VENUE-D",
    sender="HOUSE-E",
    message_id=...,
    uti=...,
    prior=None,
    ticket=None,
    package=None,
    deal_date="2025-03-10",
    legs=None,
    regimes="",
    header_extra="",
    extra="",
    namespace=NAMESPACE,
):
    """Build a valid swap report as XML. Pass None to omit the corresponding element."""

    def build_identifier(scheme, value):
        return element("tradeId", value, tradeIdScheme=f"urn:example:{scheme}")

    message_id = f"M-{trade_id}-{sequence}" if message_id is ... else message_id
    uti = f"U-{trade_id}" if uti is ... else uti
    created = created.isoformat() if isinstance(created, datetime) else created
    header = (
        element("messageId", message_id, messageIdScheme="urn:example:message")
        + element("sentBy", sender)
        + element("sendTo", broker)
        + element("creationTimestamp", created)
    )
    booking_xml = (
        '<partyReference href="clearingDCO"/>'
        + build_identifier("contract-id", "0042")
        + build_identifier("booking-id", trade_id)
        + build_identifier("link-id", prior)
        + build_identifier("ticket-id", ticket)
        + build_identifier("package-id", package)
    )
    usi_xml = element(
        "issuer", "007NS", issuerIdScheme="USINamespace"
    ) + build_identifier("usi", "DECOY")
    uti_xml = element("issuer", "DECOY") + build_identifier("uti", uti)
    trade_info = (
        '<partyReference href="party1"/>' + element("clearingStatus", status) + regimes
    )
    trade_header = (
        "".join(
            element("partyTradeIdentifier", block)
            for block in (booking_xml, usi_xml, uti_xml)
        )
        + element("partyTradeInformation", trade_info)
        + element("tradeDate", deal_date)
        + header_extra
    )
    legs = leg() + leg("party2", "party1", rate=None) if legs is None else legs
    swap = element("swap", element("productType", "Swap:Plain") + legs)
    body = (
        element("header", header)
        + element(
            "correlationId",
            f"C-{trade_id}",
            correlationIdScheme="urn:example:correlation",
        )
        + element("sequenceNumber", sequence)
        + element("asOfDate", deal_date)
        + element("originatingEvent", event, originatingEventScheme="urn:example:event")
        + element("trade", element("tradeHeader", trade_header) + swap)
        + party("party1", party1)
        + party("party2", party2)
        + party("clearingDCO", "HOUSE-E")
        + party("clearingBroker1", broker)
        + party("tradeSource", venue)
        + extra
    )
    return element("eventActivityReport", body, xmlns=namespace, fpmlVersion="5-11")


def envelope(document, time=START.timestamp(), **others):
    return json.dumps({"trade_msg": document, "timestamp": time, **others}).encode()


def record(offset, value, topic="trades_stream", partition=0, key=None):
    """Build a topic table row. The timestamp is derived from the offset so duplicates match."""
    return offset, topic, partition, key, value, time_at(offset % 100_000)


def raw_row(row_id, document, time=START.timestamp(), arrived=START):
    return row_id, ("trades_stream", 0, row_id, None, arrived), document, time


def arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_raw_df(spark, *documents, first_id=1):
    """Build a raw table DataFrame with one row per document and sequential IDs."""
    rows = [
        raw_row(row_id, text) for row_id, text in enumerate(documents, start=first_id)
    ]
    return make_df(spark, rows, schemas.RAW)
