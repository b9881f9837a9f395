"""Validate raw documents against an XML schema using Spark's built-in XSD validator.

The validator only reports pass or fail. To locate an error, elements are validated top-down, each
wrapped in a standalone document (a "probe") that specifies the element's declared type.
"""

from __future__ import annotations

import sys
from collections import Counter
from typing import NamedTuple
from xml.etree.ElementTree import Element
from xml.sax.saxutils import escape, quoteattr

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tradeloom.functions.columns import with_columns_no_pushdown
from tradeloom.functions.xml_readers import TAG, Reader, read_xml, struct_of
from tradeloom.session import tuned
from tradeloom.sources.workspace import stored
from tradeloom.sources.xsd import XSD_NAMESPACE, ElementType, Schema, local_name

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_XSI_TYPE = f"{{{XSD_NAMESPACE}-instance}}type"
_PROBE_TEMPLATE = (
    f'<probe xmlns:xs="{XSD_NAMESPACE}" xmlns:xsi="{XSD_NAMESPACE}-instance"'
    ' xsi:type="xs:anyType">{}{}</probe>'
)
_PROBES_TYPE = ArrayType(
    StructType(
        [StructField(name, StringType()) for name in ("path", "rule", "within", "xml")]
    )
)
# Probes are many times larger than their document, so use small batches to limit worker memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "256k"}

# Match the XML declaration separately because its quoted values may contain "?>".
_XML_DECLARATION_PATTERN = r"""<\?xml\s(?:[^"'?]++|"[^"]*+"|'[^']*+')*+\?>"""
_DOCTYPE_PATTERN = rf"(?s)\A\ufeff?(?:{_XML_DECLARATION_PATTERN})?+(?:[^<]++|<\?.*?\?>|<!--.*?-->)*+<!DOCTYPE"


class _SerializedElement(NamedTuple):
    """An element's XML between its tag name and end tag, and the IDs it defines and references."""

    inner: str
    ids: set[str]
    references: set[str]


def _format_qname(name: str, prefix: str) -> tuple[str, str]:
    """Return the serialized qualified name and the namespace declaration for its prefix."""
    namespace, _, local = name.lstrip("{").rpartition("}")
    return (
        (f"{prefix}:{local}", f" xmlns:{prefix}={quoteattr(namespace)}")
        if namespace
        else (local, "")
    )


def _serialize_element(
    element: Element,
    element_type: ElementType,
    serialized: dict[Element, _SerializedElement],
) -> _SerializedElement:
    """Serialize an element using its children in ``serialized``. Other children are left empty."""
    parts = []
    values_by_type = {"ID": set(), "IDREF": set(), "IDREFS": set()}
    for index, (name, value) in enumerate(element.items()):
        if name != _XSI_TYPE:
            parts.append(
                " {0}={2}{1}".format(
                    *_format_qname(name, f"a{index}"), quoteattr(value)
                )
            )
        if name in element_type.attributes:
            values_by_type.get(element_type.attributes[name].builtin, set()).update(
                value.split()
            )
    ids = values_by_type["ID"]
    references = values_by_type["IDREF"] | values_by_type["IDREFS"]
    parts.append(">" + escape(element.text or ""))
    for child in element:
        inner, child_ids, child_references = serialized.get(child, (">", (), ()))
        ids.update(child_ids)
        references.update(child_references)
        tag, declaration = _format_qname(child.tag, "e")
        parts.append(f"<{tag}{declaration}{inner}</{tag}>{escape(child.tail or '')}")
    return _SerializedElement("".join(parts), ids, references)


def _probes_reader(roots: dict[str, ElementType]) -> Reader:
    """Build a reader that emits a probe for each element with a named type, parents first.

    ``within`` is the path of the nearest ancestor with a probe. The root comes first, without XML.
    """

    def build_probes(root: Element) -> list[tuple]:
        if root.tag not in roots:
            return []
        nodes = [(root, roots[root.tag], f"/{local_name(root.tag)}", None)]
        for element, element_type, path, ancestor_path in nodes:
            tag_counts = Counter()
            for child in element:
                # Elements with an explicit xsi:type are only validated as part of the document.
                if child.tag in element_type.children and _XSI_TYPE not in child.attrib:
                    tag_counts[child.tag] += 1
                    child_path = (
                        f"{path}/{local_name(child.tag)}[{tag_counts[child.tag]}]"
                    )
                    parent_path = (
                        path if element_type.name or element is root else ancestor_path
                    )
                    nodes.append(
                        (
                            child,
                            element_type.children[child.tag].type,
                            child_path,
                            parent_path,
                        )
                    )
        serialized = {}
        for element, element_type, _, _ in reversed(nodes):
            serialized[element] = _serialize_element(element, element_type, serialized)

        probes = [
            (nodes[0][2], local_name(roots[root.tag].name or root.tag), None, None)
        ]
        for element, element_type, path, ancestor_path in nodes[1:]:
            if element_type.name:
                inner, ids, references = serialized[element]
                # Include IDs defined elsewhere in the document so only dangling references fail.
                external_ids = (references & serialized[root].ids) - ids
                ids_xml = "".join(
                    f'<id xsi:type="xs:ID">{escape(name)}</id>' for name in external_ids
                )
                tag_start = '<it xsi:type="{}"{}'.format(
                    *_format_qname(element_type.name, "t")
                )
                xml = _PROBE_TEMPLATE.format(f"{tag_start}{inner}</it>", ids_xml)
                probes.append((path, local_name(element_type.name), ancestor_path, xml))
        return probes

    return Reader(_PROBES_TYPE, build_probes)


def _is_invalid(xml: Column, xsd_path: str) -> Column:
    options = {
        "rowValidationXSDPath": xsd_path,
        "columnNameOfCorruptRecord": "_refused",
    }
    return F.from_xml(xml, "_refused string", options)["_refused"].isNotNull()


class SchemaValidator:
    """Validates documents against a compiled schema, after checking that executors can load it."""

    def __init__(self, spark: SparkSession, schema: Schema):
        self.schema = schema
        self._path = schema.publish(spark)
        # If Spark cannot load the schema, it marks every document invalid, even this trivial one.
        trivial_xml = F.format_string(_PROBE_TEMPLATE.format("%s", ""), "id")
        if (
            spark.range(1, numPartitions=1)
            .select(_is_invalid(trivial_xml, self._path))
            .first()[0]
        ):
            raise RuntimeError(f"the executors cannot load the schema at {self._path}")

    def with_verdict(self, raw_df: DataFrame) -> DataFrame:
        """Add ``is_valid``: whether ``trade_msg`` is well-formed and conforms to the schema."""
        document = F.col("trade_msg")
        # Reject DOCTYPEs before the validator can expand entities or fetch external resources.
        has_doctype = document.contains("<!DOCTYPE") & document.rlike(_DOCTYPE_PATTERN)
        without_bom = F.regexp_replace(document, "\\A\ufeff", "")
        is_valid = ~(
            document.isNull() | has_doctype | _is_invalid(without_bom, self._path)
        )
        return with_columns_no_pushdown(raw_df, is_valid=is_valid)

    def violation(self, root_tag: Column) -> Column:
        """Classify a failure as ``null_payload``, ``malformed``, ``wrong_root`` or ``invalid``."""
        return (
            F.when(F.col("trade_msg").isNull(), "null_payload")
            .when(root_tag.isNull(), "malformed")
            .when(~root_tag.isin(*self.schema.roots), "wrong_root")
            .otherwise("invalid")
        )

    def violations(self, raw_df: DataFrame) -> DataFrame:
        """Return the ``row_id`` and ``violation`` of each row that fails validation.

        An ``invalid`` document yields one row per innermost failing element, with its ``path`` and
        the violated ``rule`` (its schema type name). The result is materialized eagerly because
        the batch size limit only applies if it is set while the job runs.
        """

        def accumulate_failures(failures: Column, probe: Column) -> Column:
            parent_failed = F.array_contains(failures["path"], probe["within"])
            probe_failed = probe["within"].isNull() | (
                parent_failed & _is_invalid(probe["xml"], self._path)
            )
            return F.when(probe_failed, F.array_append(failures, probe)).otherwise(
                failures
            )

        parsed_xml = read_xml(
            struct_of(root=TAG, probes=_probes_reader(self.schema.roots))
        )("trade_msg")
        invalid_df = self.with_verdict(raw_df.select("row_id", "trade_msg")).where(
            "NOT is_valid"
        )
        probed_df = with_columns_no_pushdown(
            invalid_df.withColumn("cut", parsed_xml),
            failed=F.aggregate(
                "cut.probes", F.array().cast(_PROBES_TYPE), accumulate_failures
            ),
        )
        parent_paths = F.array_compact("failed.within")
        innermost = F.filter(
            "failed", lambda probe: ~F.array_contains(parent_paths, probe["path"])
        )
        violation = self.violation(F.col("cut.root")).alias("violation")
        violations_df = probed_df.select(
            "row_id", violation, F.inline_outer(innermost)
        ).drop("within", "xml")
        with tuned(raw_df.sparkSession, _SMALL_BATCH_CONF):
            return stored(violations_df)
