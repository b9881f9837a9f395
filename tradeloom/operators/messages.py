"""Parse selected fields of each report into a flat message and extract trade columns from it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from tradeloom.functions.strict_json import with_json_fields
from tradeloom.functions.variants import text_at
from tradeloom.functions.xml_readers import (
    LEADING_TEXT,
    TAG,
    Reader,
    first,
    map_by_attribute,
    read_xml,
    struct_of,
)
from tradeloom.functions.xml_trees import Branches, read_with_json
from tradeloom.operators.ordering import with_row_number_desc
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# Message key -> source report field. `trade_date` is the report's creation time.
FIXED_KEYS = {
    "trade_date": "created_at",
    "murex_trade_id": "trade_id",
    "usinamespace": "usi_issuer",
    "usi": "uti",
}

# The message keys that make up the trade table. Column names are the lowercased keys.
TRADE_KEYS = (
    "clearingBroker1",
    "clearingDCO",
    "murex_trade_id",
    "party1",
    "party2",
    "tradeSource",
    "trade_date",
    "usi",
    "usinamespace",
)
TRADE_COLUMNS = {key.lower(): key for key in TRADE_KEYS}


def message_parts_reader(vocabulary: Vocabulary) -> Reader:
    """Build an XML reader for a message's ``root`` tag, fixed keys and ``parties``."""
    fields = vocabulary.fields()
    return struct_of(
        root=TAG,
        **{
            key: first(fields[name].path, LEADING_TEXT)
            for key, name in FIXED_KEYS.items()
        },
        parties=map_by_attribute(
            vocabulary.parties, "id", first(vocabulary.here / "*", LEADING_TEXT)
        ),
    )


def missing_key_sql(parts_col: str) -> str:
    """Build SQL that returns the first fixed key missing from ``parts_col``, or null if none is."""
    cases = " ".join(
        f"WHEN {parts_col}.{key} IS NULL THEN '{key}'" for key in FIXED_KEYS
    )
    return f"CASE {cases} END"


def message_sql(parts_col: str) -> str:
    """Build SQL that merges ``parts_col`` into one map. Parties override same-named fixed keys."""
    fixed_entries = ", ".join(f"'{key}', {parts_col}.{key}" for key in FIXED_KEYS)
    merge_lambda = "(name, fixed, party) -> nullif(coalesce(party, fixed), '')"
    return f"map_zip_with(map({fixed_entries}), {parts_col}.parties, {merge_lambda})"


def parse_messages(
    raw: DataFrame,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    strict: bool = False,
    convert: Branches | None = None,
) -> DataFrame:
    """Parse each row into a ``message`` map of untrimmed strings, or set a rejection ``reason``.

    The message contains the fixed keys and the text of each party's first child, keyed by role.
    When the reason is ``missing_field``, ``missing_key`` names the key. If ``strict`` is set, a
    rejected row fails the job. Any branches in ``convert`` are serialized to JSON in the same
    parsing pass and added as ``converted``.
    """
    missing_key = F.expr(missing_key_sql("parts"))
    reason = (
        F.when(~F.col("has_payload"), "null_payload")
        .when(F.col("parts").isNull(), "malformed")
        .when(F.col("parts.root") != vocabulary.root_tag, "wrong_root")
        .when(missing_key.isNotNull(), "missing_field")
        .when(F.col("parts.parties").isNull(), "bad_party")
    )
    if strict:
        error_message = F.format_string("raw row %s was rejected: %s", "row_id", reason)
        reason = F.when(reason.isNotNull(), F.raise_error(error_message).cast("string"))
    reader = message_parts_reader(vocabulary)
    has_payload = F.isnotnull("trade_msg").alias("has_payload")
    if convert is None:
        parsed = raw.select(
            "*", has_payload, read_xml(reader)("trade_msg").alias("parts")
        )
        converted_cols = []
    else:
        result = read_with_json(reader, convert)("trade_msg").alias("_read")
        parsed = raw.select("*", has_payload, result).withColumn(
            "parts", F.col("_read.value")
        )
        converted_cols = [F.col("_read.json_text").alias("converted")]
    return parsed.withColumn("reason", reason).select(
        *raw.columns,
        *converted_cols,
        F.when(F.col("reason").isNull(), F.expr(message_sql("parts"))).alias("message"),
        "reason",
        F.when(F.col("reason") == "missing_field", missing_key).alias("missing_key"),
    )


def accepted_messages(
    raw: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the raw rows that parse successfully, with their ``message`` added."""
    parsed = parse_messages(raw, vocabulary)
    return parsed.where(F.col("reason").isNull()).drop("reason", "missing_key")


def with_message_values(
    messages: DataFrame, columns: Mapping[str, str] = TRADE_COLUMNS
) -> DataFrame:
    """Add a string column for each selected key of ``message`` (a map, variant or JSON string)."""
    message = F.col("message")
    message_type = messages.schema["message"].dataType
    if isinstance(message_type, StringType):
        return with_json_fields(messages, "message", columns)
    if isinstance(message_type, VariantType):
        return messages.withColumns(
            {name: text_at(message, key) for name, key in columns.items()}
        )
    return messages.withColumns({name: message[key] for name, key in columns.items()})


def explode_message_entries(messages: DataFrame) -> DataFrame:
    """Explode ``message`` (a map or variant) into one row per ``row_id`` and key."""
    entries = F.explode(F.col("message").cast("map<string, string>"))
    return messages.select("row_id", entries.alias("message_key", "message_value"))


def sort_by_trade_date_desc(trades: DataFrame, tie_breaker: str) -> DataFrame:
    """Sort by ``trade_date`` as a string, descending with nulls last, and add ``sort_position``."""
    sort_key = F.struct(
        F.isnotnull("trade_date"), "trade_date", F.bitwise_not(tie_breaker)
    )
    return with_row_number_desc(trades, sort_key, "sort_position")
