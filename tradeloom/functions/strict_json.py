"""Strict parsing of strings that must contain exactly one JSON value, of any length or depth.

Spark's parsers ignore anything after the first value, so ``{} junk`` would be accepted. This module
parses the input as the middle element of an array, between two sentinels containing its hash.
Trailing content then causes a parse error, an extra element or a missing sentinel. The input cannot
forge a sentinel, as it would have to contain its own hash.

The parsers also reformat numbers, e.g. ``100.0`` as ``100`` or ``1.0E2``. Where the original format
matters, each number is wrapped in a string between two sentinels, which are stripped after parsing.

The larger expressions take hundreds of JVM calls to build. Streaming queries need them for every
micro-batch, so they are cached by column name.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

from tradeloom.functions.columns import with_columns_no_pushdown
from tradeloom.functions.text import WHITE_SPACE
from tradeloom.functions.variants import text_at

_SENTINEL = "_seal"
# Key that stores the JSON text of a value nested too deeply for a variant.
_STRINGIFIED_KEY = "\0json"

_UNLIMITED = str(2**31 - 1)
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
}
# Spark can skip values of any depth, but can only build values up to 1,000 levels deep. Input of
# this many bytes is too short to reach that limit.
_SAFE_DEPTH_THRESHOLD = 1900

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_TOKEN = rf'{_STRING}|[^"\[\]{{}},]++|.'
_UP_TO_NUMBER = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})'


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _wrap_text(prefix: str, text: Column, suffix: str) -> Column:
    return F.concat(F.lit(prefix), text, F.lit(suffix))


def _parse_result_schema(item_type: DataType) -> StructType:
    return StructType().add("items", ArrayType(item_type)).add("refused", StringType())


def _parse_with_sentinel(
    text: Column, sentinel: Column, item_type: DataType, **options: str
) -> Column:
    sentinel_json = _wrap_text(f'{{"{_SENTINEL}":"', sentinel, '"}')
    wrapped = _wrap_text(
        '{"items":[',
        F.concat(sentinel_json, _wrap_text(",", text, ","), sentinel_json),
        "]}",
    )
    # Spark keeps parsing after some errors and reports them only in the corrupt record column.
    options["columnNameOfCorruptRecord"] = "refused"
    return F.from_json(wrapped, _parse_result_schema(item_type), _OPTIONS | options)


def _extract_single_item(
    parsed: Column, sentinel: Column, get_sentinel: Callable[[Column], Column]
) -> Column:
    first, middle, last = (F.get(parsed["items"], index) for index in range(3))
    is_single_item = (
        (F.size(parsed["items"]) == 3)
        & (get_sentinel(first) == sentinel)
        & (get_sentinel(last) == sentinel)
    )
    return F.when(parsed["refused"].isNull() & is_single_item, middle)


def parse_variant(text: Column) -> Column:
    """Parse JSON up to 1,000 levels deep as a variant, with no string or number length limit."""
    return F.from_json(text, VariantType(), _OPTIONS)


def _track_nesting(so_far: Column, token: Column) -> Column:
    """Track nesting depth, recording each top-level member's end offset and maximum depth."""
    is_open = token.isin("[", "{")
    is_close = token.isin("]", "}")
    depth = so_far["depth"] + is_open.cast("int") - is_close.cast("int")
    end = so_far["end"] + F.length(token)
    is_boundary = (
        (depth == 0) | (so_far["depth"] == 0) | ((depth == 1) & (token == ","))
    )
    boundary = F.struct(
        end.alias("end"), so_far["deepest"].alias("deepest"), depth.alias("depth")
    )
    return F.struct(
        depth.alias("depth"),
        end.alias("end"),
        F.when(is_boundary, 0)
        .otherwise(F.greatest(so_far["deepest"], depth))
        .alias("deepest"),
        F.when(is_boundary, F.array_append(so_far["cuts"], boundary))
        .otherwise(so_far["cuts"])
        .alias("cuts"),
    )


def _limit_depth(
    text: Column, sentinel: Column, stringify: Callable[[Column], Column]
) -> Column:
    """Replace each too deeply nested member value with ``stringify`` applied to its compact JSON.

    Non-object input is stringified as a whole. Returns null unless the input is one JSON value.
    """
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))

    def stringify_compact(value: Column) -> Column:
        return stringify(F.regexp_replace(value, rf"({_STRING})|\s++", "$1"))

    def rewrite_member(left: Column, right: Column) -> Column:
        raw_member = F.substring(
            trimmed, left["end"] + 1, right["end"] - left["end"] - 1
        )
        key = F.regexp_extract(raw_member, rf"\A\s*+{_STRING}\s*+:", 0)
        value = F.substr(raw_member, F.length(key) + 1)
        is_too_deep = 2 * right["deepest"] > _SAFE_DEPTH_THRESHOLD
        return F.when(is_too_deep, F.concat(key, stringify_compact(value))).otherwise(
            raw_member
        )

    def rebuild_json(state: Column) -> Column:
        boundaries = state["cuts"]
        members = F.zip_with(
            *(F.slice(boundaries, start, F.size(boundaries) - 1) for start in (1, 2)),
            rewrite_member,
        )
        object_json = F.when(
            trimmed.startswith("{"), _wrap_text("{", F.array_join(members, ","), "}")
        )
        is_single_value = F.array_position(boundaries["depth"], 0) == F.size(boundaries)
        return F.when(
            is_single_value, object_json.otherwise(stringify_compact(trimmed))
        )

    empty_boundaries = (
        F.array()
        .cast("array<struct<end: int, deepest: int, depth: int>>")
        .alias("cuts")
    )
    initial_state = F.struct(
        *[F.lit(0).alias(name) for name in ("depth", "end", "deepest")],
        empty_boundaries,
    )
    tokens = F.regexp_extract_all(trimmed, F.lit(_TOKEN), 0)
    sentinel_schema = StructType().add(_SENTINEL, StringType())
    wrapped = _wrap_text('{"":', text, "}")
    parsed = _parse_with_sentinel(
        wrapped, sentinel, sentinel_schema, maxNestingDepth=_UNLIMITED
    )
    # Bind the result to a lambda variable via a single-element array so the text is parsed once.
    is_json = F.exists(
        F.array(parsed),
        lambda result: _extract_single_item(
            result, sentinel, itemgetter(_SENTINEL)
        ).isNotNull(),
    )
    return F.when(
        is_json, F.aggregate(tokens, initial_state, _track_nesting, rebuild_json)
    )


def _wrap_in_same_type(text: Column) -> Column:
    """Wrap a deeply nested array or object as a string in shallow JSON of the same type."""
    wrapper = F.to_json(F.create_map(F.lit(_STRINGIFIED_KEY), text))
    return F.when(text.startswith("["), _wrap_text("[", wrapper, "]")).otherwise(
        wrapper
    )


def _to_json_string(text: Column) -> Column:
    return F.to_json(text.cast("variant"))


def restore_text(value: Column) -> Column:
    """Extract text like ``text_at``, also unwrapping values that ``with_variant`` stringified."""
    return F.coalesce(
        text_at(value, _STRINGIFIED_KEY),
        text_at(value, 0, _STRINGIFIED_KEY),
        text_at(value),
    )


@cache
def _variant_parse_columns(source: str) -> tuple[Column, Column, Column]:
    """Build the sentinel, parse result and variant expressions for the ``source`` column.

    The caller must add the sentinel as ``_expected`` and the parse result as ``_read``.
    """
    text = F.col(source).cast("string")
    sentinel = F.col("_expected")
    value = _extract_single_item(
        F.col("_read"), sentinel, lambda item: text_at(item, _SENTINEL)
    )
    fallback = parse_variant(_limit_depth(text, sentinel, _wrap_in_same_type))
    return (
        _seal(text),
        _parse_with_sentinel(text, sentinel, VariantType()),
        F.coalesce(value, fallback),
    )


def with_variant(df: DataFrame, output_col: str, source: str) -> DataFrame:
    """Parse ``source`` into the variant ``output_col``, or null unless it is one JSON value.

    A top-level member nested too deeply for a variant keeps its JSON type, and its text can be
    recovered with ``restore_text``. For duplicate keys, the last value wins. Spark only supports
    this for variants through a session config, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel, parsed, value = _variant_parse_columns(source)
    parsed_df = with_columns_no_pushdown(
        with_columns_no_pushdown(df, _expected=sentinel), _read=parsed
    )
    return with_columns_no_pushdown(parsed_df, **{output_col: value}).drop(
        "_read", "_expected"
    )


@cache
def _wrap_numbers(source: str) -> tuple[Column, Column, Column]:
    """Return the JSON with each number wrapped in sentinels, plus the prefix and suffix used."""
    text, sentinel = F.col(source), F.col("_expected")
    # Each number becomes an array, which is valid in exactly the same positions as a number.
    prefix = _wrap_text('["', sentinel, "(")
    suffix = _wrap_text(")", sentinel, '"]')
    is_short = F.octet_length(text) < _SAFE_DEPTH_THRESHOLD
    shallow_json = F.when(is_short, text).otherwise(
        _limit_depth(text, sentinel, _to_json_string)
    )
    replacement = F.concat(F.lit("$1"), prefix, F.lit("$2"), suffix)
    return (
        F.regexp_replace(shallow_json, F.lit(_UP_TO_NUMBER), replacement),
        prefix,
        suffix,
    )


def with_json_fields(
    df: DataFrame, source: str, column_to_key: Mapping[str, str]
) -> DataFrame:
    """Extract the given top-level keys as columns; all are null unless ``source`` is a JSON object.

    Strings are returned unquoted. Other values are returned as compact JSON, preserving number
    formatting and key order. For duplicate keys, the last value wins.
    """
    keys = list(dict.fromkeys([_SENTINEL, *column_to_key.values()]))
    # Rename fields by position, as Spark cannot distinguish names that differ only in case.
    named_schema = StructType()
    positional_schema = StructType()
    for index, key in enumerate(keys):
        named_schema.add(key, StringType())
        positional_schema.add(f"key_{index}", StringType())

    sentinel = F.col("_expected")
    wrapped, prefix, suffix = _wrap_numbers(source)
    parsed = _parse_with_sentinel(wrapped, sentinel, named_schema).cast(
        _parse_result_schema(positional_schema)
    )
    parsed_df = with_columns_no_pushdown(
        with_columns_no_pushdown(df, _expected=_seal(F.col(source))), _read=parsed
    )

    output_columns = {
        name: F.replace(F.replace(f"_value.key_{keys.index(key)}", prefix), suffix)
        for name, key in column_to_key.items()
    }
    parsed_df = parsed_df.withColumn(
        "_value", _extract_single_item(F.col("_read"), sentinel, itemgetter("key_0"))
    )
    return parsed_df.withColumns(output_columns).drop("_value", "_read", "_expected")
