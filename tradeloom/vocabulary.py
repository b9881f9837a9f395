"""Mappings from trade report fields to their XML paths."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from tradeloom.functions import text
from tradeloom.functions.xml_readers import Path

# Field name -> the `id` of the party element with that role.
PARTY_ROLES = {
    "party1": "party1",
    "party2": "party2",
    "house": "clearingDCO",
    "broker": "clearingBroker1",
    "venue": "tradeSource",
}

CALCULATION = "calculationPeriodAmount/calculation"
NOTIONAL_SCHEDULE = f"{CALCULATION}/notionalSchedule/notionalStepSchedule"


@dataclass(frozen=True)
class Field:
    """A report field: the text of the first match for ``path``, optionally parsed by ``form``."""

    path: Path
    form: Callable[[Column], Column] | None = None

    def value(self, raw_text: Column) -> Column:
        """Trim and parse the text, returning null if it is missing, empty or malformed."""
        return (
            self.form(text.trim_to_null(raw_text))
            if self.form
            else text.trim_to_null(raw_text)
        )


@dataclass(frozen=True)
class Vocabulary:
    """The root element, namespace and identifier schemes of a feed's reports.

    The ``urn:example:`` defaults are placeholders. Set the URIs that your feed uses.
    """

    root: str = "eventActivityReport"
    namespace: str = "urn:example:reporting"
    booking_scheme: str = "urn:example:booking-id"
    uti_scheme: str = "urn:example:uti"
    link_scheme: str = "urn:example:link-id"
    ticket_scheme: str = "urn:example:ticket-id"
    package_scheme: str = "urn:example:package-id"
    contract_scheme: str = "urn:example:contract-id"
    issuer_scheme: str = "USINamespace"

    @property
    def here(self) -> Path:
        """The empty base path for building paths in the report namespace."""
        return Path(self.namespace)

    @property
    def root_tag(self) -> str:
        """The qualified root tag that identifies a document as a report."""
        return self.here.tag(self.root)

    @property
    def identifiers(self) -> Path:
        """The path to each party's trade identifier elements."""
        return self.here / "trade/tradeHeader/partyTradeIdentifier"

    @property
    def information(self) -> Path:
        """The path to the elements holding each party's status and reporting obligations."""
        return self.here / "trade/tradeHeader/partyTradeInformation"

    @property
    def legs(self) -> Path:
        """The path to the swap legs."""
        return self.here / "trade/swap/swapStream"

    @property
    def parties(self) -> Path:
        """The path to the top-level party elements, whose ``id`` attribute is their role."""
        return self.here / "party"

    def trade_id(self, scheme: str) -> Path:
        """Return the path to the trade identifiers in the given scheme."""
        return (self.identifiers / "tradeId").where("tradeIdScheme", scheme)

    def party_code(self, role: str) -> Path:
        """Return the path to the party codes for the given role."""
        return self.parties.where("id", role) / "partyId"

    def leg_fields(self, leg: Path) -> dict[str, Field]:
        """Return the field definitions for the swap legs at path ``leg``."""
        dates = leg / "calculationPeriodDates"
        return {
            "start_date": Field(dates / "effectiveDate/unadjustedDate", text.as_date),
            "end_date": Field(dates / "terminationDate/unadjustedDate", text.as_date),
            "notional": Field(leg / NOTIONAL_SCHEDULE / "initialValue", text.as_amount),
            "currency": Field(leg / NOTIONAL_SCHEDULE / "currency"),
            "fixed_rate": Field(
                leg / CALCULATION / "fixedRateSchedule/initialValue", text.as_rate
            ),
            "rate_index": Field(
                leg / CALCULATION / "floatingRateCalculation/floatingRateIndex"
            ),
        }

    def fields(self) -> dict[str, Field]:
        """Return all report fields by name. Leg fields come from the first leg that has them."""
        issuer = (self.identifiers / "issuer").where(
            "issuerIdScheme", self.issuer_scheme
        )
        return {
            "message_id": Field(self.here / "header/messageId"),
            "sender": Field(self.here / "header/sentBy"),
            "created_at": Field(
                self.here / "header/creationTimestamp", text.as_instant
            ),
            "sequence_no": Field(self.here / "sequenceNumber", text.as_count),
            "event_name": Field(self.here / "originatingEvent"),
            "trade_id": Field(self.trade_id(self.booking_scheme)),
            "uti": Field(self.trade_id(self.uti_scheme)),
            "prior_id": Field(self.trade_id(self.link_scheme)),
            "ticket_id": Field(self.trade_id(self.ticket_scheme)),
            "package_id": Field(self.trade_id(self.package_scheme)),
            "usi_issuer": Field(issuer),
            "clearing_status": Field(self.information / "clearingStatus"),
            "deal_date": Field(self.here / "trade/tradeHeader/tradeDate", text.as_date),
            "product": Field(self.here / "trade/swap/productType"),
            **{
                name: Field(self.party_code(role)) for name, role in PARTY_ROLES.items()
            },
            **self.leg_fields(self.legs),
        }


DEFAULT_VOCABULARY = Vocabulary()
