"""Extract text and attributes from XML documents, parsing once for any number of fields.

Spark's ``from_xml`` ignores namespaces, matches names case-insensitively and loses the order of
differently named children, so it cannot distinguish a report from a similarly shaped document. This
module only locates nodes, in Arrow batches on the executors. Trimming, casting and all further
processing are left to Spark.

Declare the fields to extract by composing readers::

    root = Path("urn:example:reporting")
    reader = each(root / "party", struct_of(role=attribute("id"), code=first(root / "partyId")))
    df.select(read_xml(reader)("trade_msg"))
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DOCUMENTS_PER_CHUNK = 256
_BYTES_PER_CHUNK = 1 << 18
_MAX_REPEATED_NAMESPACE_LENGTH = 200

# A tag, plus an optional attribute name and value to filter on.
Step = tuple[str, str | None, str | None]


@dataclass(frozen=True)
class Path:
    """A relative path of child steps in one namespace, matched regardless of prefix."""

    namespace: str = ""
    steps: tuple[Step, ...] = ()

    def __truediv__(self, names: str) -> Path:
        """Append the steps in ``a/b/c``; ``*`` matches any child in any namespace."""
        steps = tuple((self.tag(name), None, None) for name in names.split("/"))
        return Path(self.namespace, self.steps + steps)

    def where(self, attribute_name: str, value: str) -> Path:
        """Filter the last step to elements with the given attribute value."""
        return Path(
            self.namespace,
            (*self.steps[:-1], (self.steps[-1][0], attribute_name, value)),
        )

    def tag(self, name: str) -> str:
        """Qualify a local name with the namespace, in the format the ``TAG`` reader returns."""
        return f"{{{self.namespace}}}{name}" if self.namespace and name != "*" else name


class Reader(NamedTuple):
    """A function that extracts a value from an element, paired with the value's Spark type.

    ``read_written``, if set, extracts the root's value from the document bytes without building a
    tree. It is used when namespace resolution is disabled.

    ``combine``, if set, is a partial aggregation: it reduces the values read from a chunk of
    documents to at most as many values of the Spark type. These fill the chunk's first rows and the
    rest are null, so it is only suitable for queries that then aggregate over all rows.
    """

    data_type: DataType
    read: Callable[[Element], Any]
    read_written: Callable[[bytes], Any] | None = None
    combine: Callable[[Iterator[Any]], Any] | None = None


def own_text(element: Element) -> str:
    """Concatenate an element's direct text nodes."""
    text = element.text or ""
    # Iterating over a slice is several times faster than iterating over the element itself.
    for child in element[:]:
        text += child.tail or ""
    return text


TAG = Reader(StringType(), lambda element: element.tag)
OWN_TEXT = Reader(StringType(), own_text)
LEADING_TEXT = Reader(StringType(), lambda element: element.text or "")


def _matches(element: Element, steps: tuple[Step, ...]) -> list[Element]:
    matches = [element]
    for tag, attribute_name, value in steps:
        parents, matches = matches, []
        for parent in parents:
            matches += parent[:] if tag == "*" else parent.findall(tag)
        if attribute_name is not None:
            matches = [child for child in matches if child.get(attribute_name) == value]
    return matches


def attribute(name: str) -> Reader:
    """Read an attribute's value; null if it is missing."""
    return Reader(StringType(), lambda element: element.get(name))


def first(path: Path, reader: Reader = OWN_TEXT) -> Reader:
    """Read the path's first match in document order; null if nothing matches."""
    steps, read = path.steps, reader.read

    def read_first(element: Element) -> Any:
        matches = _matches(element, steps)
        return read(matches[0]) if matches else None

    return Reader(reader.data_type, read_first)


def each(path: Path, reader: Reader = OWN_TEXT) -> Reader:
    """Read every match of the path, in document order, into an array."""
    steps, read = path.steps, reader.read
    return Reader(
        ArrayType(reader.data_type),
        lambda element: [read(match) for match in _matches(element, steps)],
    )


def map_by_attribute(path: Path, key_attribute: str, reader: Reader) -> Reader:
    """Read matches into a map keyed by ``key_attribute``; duplicate keys keep the last value.

    The map is null if any match has a null key or value.
    """
    steps, read = path.steps, reader.read

    def read_map(element: Element) -> dict[str, Any] | None:
        entries = [
            (match.get(key_attribute), read(match))
            for match in _matches(element, steps)
        ]
        return None if any(None in entry for entry in entries) else dict(entries)

    return Reader(MapType(StringType(), reader.data_type), read_map)


def struct_of(**readers: Reader) -> Reader:
    """Read multiple fields from one element into a struct."""
    fields = [StructField(name, reader.data_type) for name, reader in readers.items()]
    read_fns = [reader.read for reader in readers.values()]
    return Reader(
        StructType(fields), lambda element: tuple([read(element) for read in read_fns])
    )


def if_tag(tag: str, reader: Reader) -> Reader:
    """Read the element only if it has the given tag; null otherwise."""
    read = reader.read
    return Reader(
        reader.data_type, lambda element: read(element) if element.tag == tag else None
    )


def by_tag(readers: Mapping[str, Reader]) -> Reader:
    """Dispatch to the reader for the element's tag; null if there is none.

    All readers must have the same data type.
    """
    read_fns = {tag: reader.read for tag, reader in readers.items()}
    return Reader(
        next(iter(readers.values())).data_type,
        lambda element: (
            read_fns[element.tag](element) if element.tag in read_fns else None
        ),
    )


def _reject_doctype(*_declaration: object) -> None:
    raise expat.ExpatError("a DOCTYPE is not accepted")


def create_parser(
    on_start: Callable, on_end: Callable, on_text: Callable, *, full_names: bool = False
) -> expat.XMLParserType:
    """Create an Expat parser that calls the given element and text handlers and rejects DOCTYPEs.

    Names are reported unresolved, or in ``parse_with_full_names`` format if ``full_names`` is set.
    """
    parser = expat.ParserCreate("utf-8", "}" if full_names else None, intern=None)
    parser.namespace_prefixes = full_names
    parser.buffer_text = True
    parser.StartDoctypeDeclHandler = _reject_doctype
    parser.StartElementHandler = on_start
    parser.EndElementHandler = on_end
    parser.CharacterDataHandler = on_text
    return parser


def _create_tree_parser(builder: ElementTree.TreeBuilder) -> expat.XMLParserType:
    return create_parser(builder.start, builder.end, builder.data)


def parse_as_written(document: bytes) -> Element:
    """Parse a document into a tree, leaving namespace prefixes unresolved."""
    builder = ElementTree.TreeBuilder()
    _create_tree_parser(builder).Parse(document, True)
    return builder.close()


def parse_with_full_names(document: bytes) -> Element:
    """Parse a document into a tree whose names include both the namespace and the original prefix.

    A full name is ``local``, ``namespace}local`` or ``namespace}local}prefix``. Namespace
    declarations are kept as attributes, ahead of the others. Very long namespaces are rejected
    because every element would store a copy.
    """
    builder = ElementTree.TreeBuilder()
    declarations = {}
    parser = create_parser(builder.start, builder.end, builder.data, full_names=True)

    # Swap the start handler only for elements that declare a namespace.
    def on_namespace_declaration(prefix: str | None, namespace: str | None) -> None:
        if namespace and len(namespace) > _MAX_REPEATED_NAMESPACE_LENGTH:
            raise expat.ExpatError("the namespace is too long for full names")
        declarations[f"xmlns:{prefix}" if prefix else "xmlns"] = namespace or ""
        parser.StartElementHandler = start_with_declarations

    def start_with_declarations(name: str, attributes: dict[str, str]) -> None:
        builder.start(name, declarations | attributes)
        declarations.clear()
        parser.StartElementHandler = builder.start

    parser.StartNamespaceDeclHandler = on_namespace_declaration
    try:
        parser.Parse(document, True)
    finally:
        # Break the handler-parser reference cycle, which would keep the tree alive until GC runs.
        parser.StartNamespaceDeclHandler = parser.StartElementHandler = None
    return builder.close()


def written_name(full_name: str) -> str:
    """Convert a full name to its source form: ``prefix:local`` or ``local``."""
    parts = full_name.split("}")
    return f"{parts[2]}:{parts[1]}" if len(parts) == 3 else parts[-1]


def resolved_name(full_name: str) -> str:
    """Convert a full name to the form ``Path`` matches: ``{namespace}local`` or ``local``."""
    parts = full_name.split("}")
    return f"{{{parts[0]}}}{parts[1]}" if len(parts) > 1 else full_name


def raw_root_name(document: bytes | None) -> str | None:
    """Return the unresolved root name, or None if any part of the document is malformed."""
    try:
        return _parse_root_name(document or b"", separator=None).tag
    except expat.ExpatError:
        return None


def iter_root_children(document: bytes) -> Iterator[Element]:
    """Stream the root's children from a well-formed document, keeping only a few in memory."""
    builder = ElementTree.TreeBuilder()
    wrapper = builder.start("", {})
    parser = _create_tree_parser(builder)
    for start in range(0, len(document), _BYTES_PER_CHUNK):
        is_last = start + _BYTES_PER_CHUNK >= len(document)
        parser.Parse(document[start : start + _BYTES_PER_CHUNK], is_last)
        fully_parsed = slice(None if is_last else -1)
        for root in wrapper:
            yield from root[fully_parsed]
            del root[fully_parsed]


def _parse_with_namespaces(document: bytes) -> Element:
    if b"<!DOCTYPE" in document:
        # Raises for a real declaration, before any entity expands, but not for quoted text.
        parse_as_written(document)
    return ElementTree.fromstring(document, ElementTree.XMLParser(encoding="utf-8"))


def _parse_root_name(document: bytes, separator: str | None = "}") -> Element:
    """Check well-formedness and return an empty root, in under half the time of a full parse."""
    names = []
    parser = expat.ParserCreate("utf-8", namespace_separator=separator)

    def capture_root_name(name: str, _attributes: object) -> None:
        names.append("{" + name if "}" in name else name)
        parser.StartElementHandler = None

    parser.StartDoctypeDeclHandler = _reject_doctype
    parser.StartElementHandler = capture_root_name
    parser.Parse(document, True)
    return Element(names[0])


def document_reader(
    reader: Reader, *, namespaces: bool = True
) -> Callable[[bytes | None], Any]:
    """Build the function that ``read_xml`` applies to each document's bytes."""
    parse = _parse_with_namespaces if namespaces else parse_as_written
    if namespaces and reader is TAG:
        parse = _parse_root_name
    read = reader.read
    read_raw = None if namespaces else reader.read_written
    read_bytes = read_raw or (lambda document: read(parse(document)))

    def read_document(document: bytes | None) -> Any:
        try:
            return read_bytes(document) if document else None
        except (expat.ExpatError, ElementTree.ParseError):
            return None

    return read_document


def read_xml(
    reader: Reader,
    *,
    namespaces: bool = True,
    shared: bool = False,
    merge_calls: bool = False,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies the reader to each document's root element.

    The UDF returns null unless the input is a single well-formed document without a DOCTYPE. With
    ``namespaces=False``, names keep their prefixes and ``xmlns`` is an ordinary attribute.

    Results are yielded in small chunks. With ``shared``, the UDF returns whole batches instead,
    which lets Spark send the documents only once to all shared readers in the same ``select``.

    With ``merge_calls``, Spark evaluates identical calls in a ``select`` only once. The trade-off
    is that a filter on the result may parse the documents again.
    """
    read_document = document_reader(reader, namespaces=namespaces)
    arrow_type = to_arrow_type(reader.data_type)

    def read_chunk(documents: list[bytes | None]) -> Iterator[pa.Array]:
        values = map(read_document, documents)
        remaining_rows = len(documents)
        if reader.combine is None:
            yield pa.array(list(values), arrow_type)
            return
        for combined in reader.combine(value for value in values if value is not None):
            yield pa.array([combined], arrow_type)
            remaining_rows -= 1
        if remaining_rows:
            yield pa.nulls(remaining_rows, arrow_type)

    def read_xml_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            documents = batch.cast(pa.large_binary())
            for start in range(0, len(documents), _DOCUMENTS_PER_CHUNK):
                yield from read_chunk(
                    documents.slice(start, _DOCUMENTS_PER_CHUNK).to_pylist()
                )

    def read_xml_batch(batch: pa.Array) -> pa.Array:
        return pa.chunked_array(read_xml_batches([batch]), arrow_type).combine_chunks()

    udf = F.arrow_udf(read_xml_batch if shared else read_xml_batches, reader.data_type)
    # The UDF is pure, but marking it nondeterministic stops Spark from re-parsing for each filter.
    return udf if merge_calls else udf.asNondeterministic()
