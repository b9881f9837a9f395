"""Parsing, validation and profiling of the JSON envelopes that wrap documents on a topic."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.strict_json import with_variant
from tradeloom.functions.text import WHITE_SPACE, decode_utf8
from tradeloom.functions.variants import type_at, number_at, string_at
from tradeloom.sources.schemas import RECORD_POSITION_KEY

TRADES_TOPIC = "trades_stream"

# The two keys expected in every envelope.
PAYLOAD_KEY = "trade_msg"
TIME_KEY = "timestamp"

_PARTITION_BITS = 16


def filter_by_topic(records: DataFrame, topic: str = TRADES_TOPIC) -> DataFrame:
    """Return the records whose topic matches ``topic`` exactly."""
    return records.where(F.col("topic") == topic)


def drop_redeliveries(records: DataFrame) -> DataFrame:
    """Deduplicate records by topic, partition and offset."""
    # The offset comes first because it decides nearly every comparison in the underlying sort.
    return records.dropDuplicates(list(reversed(RECORD_POSITION_KEY)))


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Add each record's ``envelope`` as a variant, or the ``reason`` it is not a JSON object."""
    text = F.col("record_value").cast("string")
    reason = (
        F.when(text.isNull(), "null_value")
        .when(~F.col("_is_utf8"), "not_utf8")
        .when(F.col("envelope").isNull(), "not_json")
        .when(~F.ltrim(text, F.lit(WHITE_SPACE)).startswith("{"), "not_object")
    )
    utf8_checked = records.withColumn("_is_utf8", F.is_valid_utf8(text))
    parsed = with_variant(utf8_checked, "envelope", "record_value")
    envelope = F.when(F.col("reason").isNull(), F.col("envelope"))
    return (
        parsed.withColumn("reason", reason)
        .withColumn("envelope", envelope)
        .drop("_is_utf8")
    )


def record_metadata() -> Column:
    """Build a provenance struct of the record's position, decoded key and creation time."""
    key = decode_utf8(F.col("record_key")).alias("record_key")
    return F.struct(*RECORD_POSITION_KEY, key, "create_time").alias("record_metadata")


@cache
def raw_columns() -> tuple[Column, ...]:
    """Return the expressions that compute the raw table's columns from parsed records.

    ``row_id`` packs offset and partition, so it is stable across replays and unique within a topic.
    An out-of-range position fails the job rather than causing an ID collision.
    """
    envelope = F.col("envelope")
    offset = F.col("record_offset")
    row_id = F.shiftleft(offset, _PARTITION_BITS).bitwiseXOR(F.col("partition_id"))
    is_in_range = (F.shiftright(row_id, _PARTITION_BITS) == offset) & (
        F.col("partition_id") >= 0
    )
    error_message = F.format_string(
        "no row id for offset %s of partition %s", offset, "partition_id"
    )
    return (
        F.when(~is_in_range, F.raise_error(error_message))
        .otherwise(row_id)
        .alias("row_id"),
        record_metadata(),
        string_at(envelope, PAYLOAD_KEY).alias("trade_msg"),
        number_at(envelope, TIME_KEY).alias("msg_timestamp"),
    )


def members(envelope: Column) -> Column:
    """Return an envelope's top-level keys and values as a map of variants."""
    return envelope.try_cast("map<string, variant>")


def faulty_envelopes(records: DataFrame) -> DataFrame:
    """Return deduplicated records that are rejected, or ingested without a payload or timestamp.

    Adds the first ``reason`` that applies, and ``lands``, which is true if the record is ingested.
    """

    def validate_field(
        key: str, expected_type: str, missing_reason: str, type_reason: str
    ) -> Column:
        actual_type = F.coalesce(type_at(F.col("envelope"), key), F.lit("null"))
        return F.when(
            actual_type != expected_type,
            F.when(actual_type == "null", missing_reason).otherwise(type_reason),
        )

    reason = F.coalesce(
        "reason",
        validate_field(PAYLOAD_KEY, "string", "no_payload", "payload_type"),
        validate_field(TIME_KEY, "number", "no_time", "time_type"),
    )
    validated = parse_envelopes(records).select(
        *records.columns,
        F.col("reason").isNull().alias("lands"),
        reason.alias("reason"),
    )
    return drop_redeliveries(validated.where(F.col("reason").isNotNull()))


def _infer_column_type(key: Column, value: Column) -> Column:
    # Outside the bigint range, only the raw text shows whether a number was written as an integer.
    raw_text = F.from_json(F.col("record_value").cast("string"), "map<string, string>")[
        key
    ]
    return (
        F.when(type_at(value) != "number", type_at(value))
        .when(F.schema_of_variant(value) == "BIGINT", "integer")
        .when(
            (F.abs(number_at(value)) >= 2.0**63) & raw_text.rlike(r"\A-?\d+\z"),
            "integer",
        )
        .otherwise("double")
    )


def infer_envelope_schema(records: DataFrame) -> DataFrame:
    """Infer a column type that fits all values of each top-level envelope key, per topic."""
    key_types = F.map_entries(
        F.transform_values(members(F.col("envelope")), _infer_column_type)
    )
    # Deduplicate redeliveries after dropping the payloads, so only key names are shuffled.
    fields = (
        parse_envelopes(records)
        .where(F.col("reason").isNull())
        .select(*RECORD_POSITION_KEY, "create_time", key_types.alias("key_types"))
        .distinct()
        .select(
            "topic", "create_time", F.inline("key_types").alias("envelope_key", "kind")
        )
    )
    non_null_type = F.nullif("kind", F.lit("null"))
    column_type = (
        F.when(F.count(non_null_type) == 0, "unknown")
        .when(F.min(non_null_type) == F.max(non_null_type), F.min(non_null_type))
        .when(F.bool_and(non_null_type.isin("integer", "double")), "double")
        .otherwise("mixed")
    )
    return fields.groupBy("topic", "envelope_key").agg(
        column_type.alias("column_type"),
        F.count("*").alias("present"),
        F.count(non_null_type).alias("filled"),
        F.min("create_time").alias("first_seen"),
    )
