"""Path-based accessors for variant columns. A path is a series of object keys and array indices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _path(segments: tuple[str | int, ...]) -> str:
    def format_segment(segment: str | int) -> str:
        if isinstance(segment, int):
            return f"[{segment}]"
        return f"['{segment}']" if '"' in segment else f'["{segment}"]'

    return "$" + "".join(map(format_segment, segments))


def value_at(variant: Column, *segments: str | int) -> Column:
    """Return the variant at the path, or null if the path is missing."""
    return F.try_variant_get(variant, _path(segments), "variant")


def text_at(variant: Column, *segments: str | int) -> Column:
    """Return strings unquoted and other values as compact JSON; null if missing or JSON null."""
    return F.try_variant_get(variant, _path(segments), "string")


def type_at(variant: Column, *segments: str | int) -> Column:
    """Return the JSON type at the path, or null if the path is missing.

    The type is one of ``null``, ``string``, ``boolean``, ``object``, ``array`` or ``number``.
    """
    type_prefix = F.substring(F.schema_of_variant(value_at(variant, *segments)), 1, 3)
    json_types = F.expr(
        "map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',"
        " 'VOI', 'null', 'BOO', 'boolean', 'OBJ', 'object', 'ARR', 'array')"
    )
    return json_types[type_prefix]


def string_at(variant: Column, *segments: str | int) -> Column:
    """Return the value at the path if it is a JSON string, otherwise null."""
    return F.when(type_at(variant, *segments) == "string", text_at(variant, *segments))


def number_at(variant: Column, *segments: str | int) -> Column:
    """Return the value at the path as a double if it is a JSON number, otherwise null."""
    number = F.try_variant_get(variant, _path(segments), "double")
    return F.when(type_at(variant, *segments) == "number", number)


def items_at(variant: Column, *segments: str | int) -> Column:
    """Return the array at the path, wrapping a non-array value; empty if the path is missing.

    A repeatable XML element is converted to a JSON array only when it occurs more than once.
    """
    singleton = F.array_compact(F.array(value_at(variant, *segments)))
    return F.coalesce(
        F.try_variant_get(variant, _path(segments), "array<variant>"), singleton
    )
