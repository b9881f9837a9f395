"""Load entire valid documents into a nested, typed table whose schema is derived from their XSD."""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple
from xml.etree.ElementTree import Element

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from tradeloom.functions.text import WHITE_SPACE
from tradeloom.functions.xml_readers import TAG, Reader, own_text, read_xml
from tradeloom.functions.xml_trees import json_text
from tradeloom.operators.validation import SchemaValidator
from tradeloom.session import tuned
from tradeloom.sources.tables import replace_partitioned
from tradeloom.sources.xsd import ElementType, ValueType, local_name

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Field that holds an element's own text when it also has attributes or children.
VALUE_FIELD = "_value"

_MAX_DECIMAL_PRECISION = 38
_DEFAULT_SCALE = 18
_SPARK_TYPES = {
    "boolean": BooleanType(),
    "date": DateType(),
    "dateTime": TimestampType(),
    **dict.fromkeys(["float", "double"], DoubleType()),
    **dict.fromkeys(
        ["byte", "short", "int", "unsignedByte", "unsignedShort"], IntegerType()
    ),
    **dict.fromkeys(["long", "unsignedInt"], LongType()),
}
# Parquet can store any date an XSD allows, but Spark needs an explicit calendar rebase mode.
_PARQUET_DATETIME_CONF = {
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Small Arrow batches let validation and writing overlap with reading.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
_DATETIME_PATTERN = re.compile(r"(-?\d+-\d+-\d+)(T[\d:.]+)?(.*)")


class _FieldSpec(NamedTuple):
    """A reader that extracts part of a document as strings, and the Spark type to cast it to."""

    reader: Reader
    data_type: DataType


def _to_spark_type(value_type: ValueType) -> DataType:
    if (
        value_type.builtin.lower().endswith("integer")
        or value_type.builtin == "unsignedLong"
    ):
        return DecimalType(_MAX_DECIMAL_PRECISION, 0)
    if value_type.builtin == "decimal":
        scale = (
            _DEFAULT_SCALE
            if value_type.fraction_digits is None
            else value_type.fraction_digits
        )
        # Add the scale because all of ``total_digits`` may come before the decimal point.
        return DecimalType(
            min(
                (value_type.total_digits or _MAX_DECIMAL_PRECISION) + scale,
                _MAX_DECIMAL_PRECISION,
            ),
            scale,
        )
    return _SPARK_TYPES.get(value_type.builtin, StringType())


def _normalize_datetime(text: str) -> str:
    """Format a valid, trimmed value for Spark's casts: dates without a zone, timestamps with one."""
    if len(text) == len("yyyy-mm-dd"):
        return text
    day, time, zone = _DATETIME_PATTERN.fullmatch(text).groups()
    if time and time.startswith("T24"):
        day = date.fromisoformat(day) + timedelta(days=1)
        time = "T00:00:00"
    return f"{day}{time}{zone or 'Z'}" if time else day


def _value(
    value_type: ValueType, read_raw: Callable, read_trimmed: Callable
) -> _FieldSpec:
    """Build the spec for a scalar value. Strings are read verbatim and other types are trimmed."""

    def read_datetime(element: Element) -> str | None:
        return (text := read_trimmed(element)) and _normalize_datetime(text)

    read = {"string": read_raw, "date": read_datetime, "dateTime": read_datetime}.get(
        value_type.builtin, read_trimmed
    )
    return _FieldSpec(Reader(StringType(), read), _to_spark_type(value_type))


def _build_attribute_spec(name: str, value_type: ValueType) -> _FieldSpec:
    def read_trimmed(element: Element) -> str | None:
        return (text := element.get(name)) and text.strip(WHITE_SPACE)

    return _value(value_type, lambda element: element.get(name), read_trimmed)


def _build_text_spec(element_type: ElementType) -> _FieldSpec:
    def read_trimmed(element: Element) -> str:
        return (own_text(element) if len(element) else element.text or "").strip(
            WHITE_SPACE
        )

    if element_type.mixed:
        return _FieldSpec(
            Reader(StringType(), lambda node: "".join(node.itertext())), StringType()
        )
    return _value(element_type.value or ValueType(), own_text, read_trimmed)


def _single_pass_reader(
    element_type: ElementType, field_readers: list[Callable]
) -> Callable[[Element], tuple]:
    """Return a function that reads all of an element's fields in one pass over its children.

    ``field_readers`` has one function per field: the element's own fields, then its children.
    """
    own_readers = field_readers[: len(field_readers) - len(element_type.children)]
    child_fields = {
        tag: (index, child.repeats, field_readers[index])
        for index, (tag, child) in enumerate(
            element_type.children.items(), start=len(own_readers)
        )
    }
    defaults = [None] * len(own_readers) + [
        () if repeats else None for _, repeats, _ in child_fields.values()
    ]
    indexed_own_readers = list(enumerate(own_readers))

    def read(element: Element) -> tuple:
        fields = defaults.copy()
        for index, read_own in indexed_own_readers:
            fields[index] = read_own(element)
        for child in element[:]:
            if child_field := child_fields.get(child.tag):
                index, repeats, read_child = child_field
                if not repeats:
                    if fields[index] is None:
                        fields[index] = read_child(child)
                elif fields[index]:
                    fields[index].append(read_child(child))
                else:
                    fields[index] = [read_child(child)]
        return tuple(fields)

    return read


def _build_element_spec(
    element_type: ElementType, ancestors: tuple[ElementType, ...] = ()
) -> _FieldSpec:
    """Build a struct spec of ``_attribute``, ``_value`` and child fields, or a scalar if text-only.

    Spark schemas cannot be recursive, so an element nested within its own type is stored as JSON.
    """
    if element_type in ancestors:
        return _FieldSpec(json_text(), StringType())
    if not (element_type.attributes or element_type.children):
        return _build_text_spec(element_type)
    field_specs = (
        [(VALUE_FIELD, _build_text_spec(element_type))]
        if element_type.value or element_type.mixed
        else []
    )
    field_specs += [
        (f"_{local_name(attr)}", _build_attribute_spec(attr, value_type))
        for attr, value_type in element_type.attributes.items()
    ]
    for tag, child in element_type.children.items():
        reader, data_type = _build_element_spec(child.type, (*ancestors, element_type))
        if child.repeats:
            reader = Reader(ArrayType(reader.data_type), reader.read)
            data_type = ArrayType(data_type)
        field_specs.append((local_name(tag), _FieldSpec(reader, data_type)))

    string_schema = StructType()
    typed_schema = StructType()
    name_counts = Counter()
    for name, (reader, data_type) in field_specs:
        # Add a numeric suffix to names that differ only in namespace or case.
        name_counts[name.lower()] += 1
        name += (
            f"__{name_counts[name.lower()]}" if name_counts[name.lower()] > 1 else ""
        )
        string_schema.add(name, reader.data_type)
        typed_schema.add(name, data_type)
    read = _single_pass_reader(
        element_type, [spec.reader.read for _, spec in field_specs]
    )
    return _FieldSpec(Reader(string_schema, read), typed_schema)


class TypedTable(NamedTuple):
    """The loaded documents, and the quarantined raw rows with their ``reason``."""

    documents: DataFrame
    quarantined: DataFrame


def load_typed(
    raw: DataFrame, validator: SchemaValidator, root_tag: str, path: str
) -> TypedTable:
    """Create or replace the table at ``path`` from valid ``root_tag`` documents, in one pass.

    ``document`` has a field for every declared element and attribute. Repeatable elements become
    arrays, values are cast to their declared types, and timestamps without a zone are read as UTC.
    """
    reader, data_type = _build_element_spec(validator.schema.roots[root_tag])
    read, is_valid = reader.read, F.col("is_valid")
    root_reader = Reader(
        reader.data_type, lambda root: read(root) if root.tag == root_tag else None
    )
    parsed_df = validator.with_verdict(raw).select(
        "*",
        read_xml(root_reader, shared=True)(F.when(is_valid, F.col("trade_msg"))).alias(
            "texts"
        ),
        read_xml(TAG, shared=True)(F.when(~is_valid, F.col("trade_msg"))).alias("root"),
    )
    outcome = F.when(F.col("texts").isNotNull(), "loaded").when(is_valid, "wrong_root")
    output_df = parsed_df.select(
        "row_id",
        "record_metadata",
        F.col("texts").try_cast(data_type).alias("document"),
        F.when(F.col("texts").isNull(), F.col("trade_msg")).alias("trade_msg"),
        outcome.otherwise(validator.violation(F.col("root"))).alias("outcome"),
    )
    with tuned(raw.sparkSession, _PARQUET_DATETIME_CONF | _SMALL_BATCH_CONF):
        table_df = replace_partitioned(output_df, path, "outcome")

    is_loaded = F.col("outcome") == "loaded"
    return TypedTable(
        table_df.where(is_loaded).drop("trade_msg", "outcome"),
        table_df.where(~is_loaded)
        .drop("document")
        .withColumnRenamed("outcome", "reason"),
    )


def summarize_reports(documents_df: DataFrame) -> DataFrame:
    """Return each typed report's dates, flags and totals, reading only the required leaf fields."""
    legs = F.col("document.trade.swap.swapStream")
    schedules = (
        legs.calculationPeriodAmount.calculation.notionalSchedule.notionalStepSchedule
    )
    amount_type = "decimal(38,2)"
    notional_sum = F.aggregate(
        F.array_compact(schedules.initialValue),
        F.lit(0).cast(amount_type),
        lambda acc, value: (acc + value).cast(amount_type),
    )
    return documents_df.select(
        "row_id",
        F.col("document.sequenceNumber").cast("int").alias("sequence_no"),
        F.col("document.asOfDate").alias("as_of_date"),
        F.col("document.header.creationTimestamp").alias("created_at"),
        F.col("document.trade.tradeHeader.legacyBook").alias("legacy_book"),
        F.col("document.trade.tradeHeader.execution._electronic").alias("electronic"),
        F.size("document.party._id").alias("party_count"),
        F.size(legs["_id"]).alias("leg_count"),
        F.size(F.flatten(F.array_compact(schedules.step))).alias("step_count"),
        notional_sum.alias("notional_sum"),
    )
