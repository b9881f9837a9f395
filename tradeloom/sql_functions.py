"""Spark SQL functions for XML-to-variant conversion and trade message extraction."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tradeloom.functions.xml_readers import if_tag, read_xml
from tradeloom.functions.xml_trees import (
    UNESCAPE_REPLACEMENTS,
    json_text,
    read_with_json,
)
from tradeloom.operators.messages import (
    message_parts_reader,
    message_sql,
    missing_key_sql,
)
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def register_functions(
    spark: SparkSession,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    *,
    together: bool = False,
) -> None:
    """Register ``xml_to_variant(xml)`` and ``trade_message(xml)`` in the session.

    The first converts a whole document and the second extracts a report's flat message. Both
    return a variant, or null for an invalid document. ``document_json(variant)`` serializes a
    converted document of any depth to a JSON string.

    Enable ``together`` for queries that select both conversions of the same column, so the XML is
    parsed only once. Leave it off when calling just one of them or filtering on their results.
    """
    spark.udf.register(
        "xml_to_json_text", read_xml(json_text(), namespaces=False, shared=True)
    )
    parts_reader = if_tag(vocabulary.root_tag, message_parts_reader(vocabulary))
    spark.udf.register("trade_message_parts", read_xml(parts_reader, shared=True))
    json_sql = "xml_to_json_text(xml)"
    parts_sql = "trade_message_parts(xml)"
    if together:
        spark.udf.register(
            "xml_readings", read_with_json(parts_reader, merge_calls=True)
        )
        json_sql = "xml_readings(xml).json_text"
        parts_sql = "xml_readings(xml).value"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION xml_to_variant(xml STRING) RETURNS VARIANT
        RETURN from_json({json_sql}, 'variant', map('maxStringLen', '2147483647'))
        """)
    document_sql = "to_json(converted)"
    for escaped, unescaped in UNESCAPE_REPLACEMENTS:
        document_sql = f"replace({document_sql}, {escaped!r}, {unescaped!r})"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION document_json(converted VARIANT) RETURNS STRING
        RETURN {document_sql}
        """)
    # Bind the parsed parts through a single-element array so the document is parsed only once.
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION trade_message(xml STRING) RETURNS VARIANT
        RETURN transform(
            array({parts_sql}),
            parts -> CASE WHEN parts.parties IS NOT NULL AND {missing_key_sql("parts")} IS NULL
                     THEN to_variant_object({message_sql("parts")}) END
        )[0]
        """)
