"""String trimming and strict casts from document text to typed values.

Each cast expects trimmed input and returns null unless it matches the required format exactly.
Spark's built-in casts are too lenient for this: they accept ``2.5e6`` or ``2025-3``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d{{1,6}})?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks, returning null if nothing is left."""
    return null_if_empty(F.btrim(text, F.lit(WHITE_SPACE)))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(data.cast("string"))


def byte_count(text: Column) -> Column:
    """Return the length in UTF-8 bytes, or 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0))


def strip_invalid_xml_chars(text: Column) -> Column:
    """Remove characters that are not allowed in XML 1.0."""
    return F.regexp_replace(text, _INVALID_XML_CHARS, "")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.regexp_substr(text, F.lit(rf"\A(?:{pattern})\z")).try_cast(data_type)


def as_count(text: Column) -> Column:
    """Parse one to nine digits as an int."""
    return _cast_if_matches(text, r"\d{1,9}", "int")


def as_boolean(text: Column) -> Column:
    """Parse lowercase ``true`` or ``false`` as a boolean."""
    return _cast_if_matches(text, "true|false", "boolean")


def as_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` string as a date."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def as_amount(text: Column) -> Column:
    """Parse a plain decimal with up to 15 integer digits and 2 fractional digits."""
    return _cast_if_matches(text, r"-?\d{1,15}(?:\.\d{1,2})?", "decimal(17,2)")


def as_rate(text: Column) -> Column:
    """Parse a plain decimal with up to 2 integer digits and 8 fractional digits."""
    return _cast_if_matches(text, r"-?\d{1,2}(?:\.\d{1,8})?", "decimal(10,8)")


def as_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z``, ``+HH:mm``, ``-HH:mm`` or no offset (UTC)."""
    wall_clock = F.concat(
        F.regexp_extract(text, _TIMESTAMP_PATTERN, 1), F.lit("Z")
    ).try_cast("timestamp")
    offset = F.regexp_substr(text, F.lit(r"[+-]\d\d:\d\d\z")).try_cast(
        "interval hour to minute"
    )
    offset_micros = F.coalesce(offset.cast("bigint"), F.lit(0)) * 60_000_000
    return F.timestamp_micros(F.unix_micros(wall_clock) - offset_micros)
