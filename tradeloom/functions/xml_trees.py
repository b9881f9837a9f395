"""Readers that take in a whole document, whatever its vocabulary."""

from __future__ import annotations

import hashlib
import json
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from operator import attrgetter
from typing import Any
from xml.etree.ElementTree import Element
from xml.parsers.expat import ExpatError

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tradeloom.functions.text import WHITE_SPACE
from tradeloom.functions.xml_readers import (
    Reader,
    document_reader,
    own_text,
    parse_as_written,
    parse_with_full_names,
    create_parser,
    read_xml,
    struct_of,
    resolved_name,
    written_name,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Part of a document: each wanted child's name -> what is wanted of it, or None for all of it.
# Attributes and own text always come along.
Branches = Mapping[str, "Branches | None"]
# Each name in a tree -> the name to use in its place. None leaves names as they are.
Names = Mapping[str, str] | None

_MAX_CACHE_SIZE = 10_000
# Where paths hardly repeat, their totals are handed on early so that memory stays bounded.
_MAX_AGGREGATED_PATHS = 10_000

# With more tags, holding a document's tree and its JSON together costs more than parsing it twice.
_MAX_SHARED_PARSE_TAGS = 2_000

_MAX_NESTING_DEPTH = 200
# Folded text is marked with the two characters that no XML can hold and JSON does not escape.
_FOLDED_QUOTE, _FOLDED_BACKSLASH = "\ufffe", "\uffff"
_FOLD_OPENS, _FOLD_CLOSES = "\uffff(", "\uffff)"
UNESCAPE_REPLACEMENTS = (
    (f'"{_FOLD_OPENS}', ""),
    (f'{_FOLD_CLOSES}"', ""),
    (_FOLDED_QUOTE, '"'),
    (_FOLDED_BACKSLASH, "\\"),
)


def _struct_array_type(**columns: DataType) -> ArrayType:
    return ArrayType(
        StructType([StructField(name, kind) for name, kind in columns.items()])
    )


def _declares_namespace(attribute_name: str) -> bool:
    return attribute_name[:6] in ("xmlns", "xmlns:")


def _local_name(name: str) -> str:
    return name.rpartition("}")[2].rpartition(":")[2]


class _PicklableCache(dict):
    """A function's results by its arguments. Unlike ``functools.cache``, it can go with a task."""

    def __init__(self, function: Callable[..., str]):
        self.function = function

    def __missing__(self, key: tuple | str) -> str:
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        arguments = key if isinstance(key, tuple) else (key,)
        return self.setdefault(key, self.function(*arguments))


def _attribute_path(path: str, name: str) -> str:
    return "" if _declares_namespace(name) else f"{path}/@{_local_name(name)}"


def _member_names(attribute_names: tuple[str, ...], *tags: str) -> str:
    attributes = sorted("@" + _local_name(name) for name in attribute_names)
    return " ".join(attributes + ["/" + _local_name(tag) for tag in tags])


# A feed's documents share nearly all their names and paths, so these are worked out only once.
_CHILD_PATHS = _PicklableCache(lambda path, tag: f"{path}/{_local_name(tag)}")
_ATTRIBUTE_PATHS = _PicklableCache(_attribute_path)
_MEMBER_NAMES = _PicklableCache(_member_names)
_WRITTEN_NAMES = _PicklableCache(written_name)
_RESOLVED_NAMES = _PicklableCache(resolved_name)


def _trimmed_text(element: Element) -> str:
    return (own_text(element) if len(element) else element.text or "").strip(
        WHITE_SPACE
    )


def _to_json_value(
    element: Element,
    wanted: Branches | None,
    levels: int,
    beyond: Callable,
    names: Names,
) -> Any:
    """An element as JSON values, with ``beyond`` applied to the elements ``levels`` below it."""
    members: dict[str, Any] = {}
    for name, value in element.items():
        members["@" + (name if names is None else names[name])] = value
    text = element.text or ""
    for child in element[:]:
        text += child.tail or ""
        name = child.tag if names is None else names[child.tag]
        if wanted is not None and name not in wanted:
            continue
        if levels == 1:
            value = beyond(child)
        elif len(child) or child.keys():
            value = _to_json_value(
                child, wanted and wanted[name], levels - 1, beyond, names
            )
        else:
            value = (child.text or "").strip(WHITE_SPACE) or None
        if name not in members:
            members[name] = value
        elif isinstance(members[name], list):
            members[name].append(value)
        else:
            members[name] = [members[name], value]
    text = text.strip(WHITE_SPACE)
    if members and text:
        members["#text"] = text
    return members or text or None


def _stringify_element(element: Element, names: Names) -> str:
    """An element of any depth as marked JSON text with sorted keys, written without recursion."""
    written, pending = [], [("", element)]
    while pending:
        before, value = pending.pop()
        written.append(before)
        if isinstance(value, Element):
            value = _to_json_value(value, None, 1, lambda child: child, names)
        if isinstance(value, dict):
            items = [
                (f",{json.dumps(key, ensure_ascii=False)}:", value[key])
                for key in sorted(value)
            ]
            pending += reversed(
                [("{" + items[0][0][1:], items[0][1]), *items[1:], ("}", ...)]
            )
        elif isinstance(value, list):
            pending += reversed(
                [("[", value[0]), *((",", item) for item in value[1:]), ("]", ...)]
            )
        elif value is not ...:
            written.append(json.dumps(value, ensure_ascii=False))
    text = "".join(written).replace('"', _FOLDED_QUOTE).replace("\\", _FOLDED_BACKSLASH)
    return f"{_FOLD_OPENS}{text}{_FOLD_CLOSES}"


def _stream_parse_to_json(document: bytes) -> dict[str, Any]:
    """A whole document as JSON values, without a tree. Raises if a part would have to be folded."""
    members: dict[str, Any] = {}
    # The open elements' pieces of text, and for each its parent's members and its first piece.
    pieces: list[str] = []
    opened: list[tuple[dict[str, Any], int]] = []

    def start(_name: str, attributes: dict[str, str]) -> None:
        nonlocal members
        if len(opened) == _MAX_NESTING_DEPTH:
            raise RecursionError
        opened.append((members, len(pieces)))
        members = {}
        if attributes:
            for name in attributes:
                members["@" + name] = attributes[name]

    def end(name: str) -> None:
        nonlocal members
        value, text = members, None
        members, first = opened.pop()
        count = len(pieces) - first
        if count == 1:
            text = pieces.pop().strip(WHITE_SPACE)
        elif count:
            text = "".join(pieces[first:]).strip(WHITE_SPACE)
            del pieces[first:]
        if not value:
            value = text or None
        elif text:
            value["#text"] = text
        if name not in members:
            members[name] = value
        elif isinstance(members[name], list):
            members[name].append(value)
        else:
            members[name] = [members[name], value]

    create_parser(start, end, pieces.append).Parse(document, True)
    return members


def json_text(wanted: Branches | None = None, names: Names = None) -> Reader:
    """The document, or only its ``wanted`` branches, as JSON under the root's name.

    Attributes become ``@name``, repeated children an array, and text beside either ``#text``.
    A variant cannot hold any depth, so an element 200 levels below the root is folded into a string
    of its JSON text. ``unfolded_json`` puts that back in its place.
    """
    folded = partial(_stringify_element, names=names)

    def convert(root: Element) -> str:
        name = root.tag if names is None else names[root.tag]
        value = _to_json_value(root, wanted, _MAX_NESTING_DEPTH, folded, names)
        return json.dumps({name: value}, check_circular=False)

    def convert_written(document: bytes) -> str:
        try:
            return json.dumps(_stream_parse_to_json(document), check_circular=False)
        except RecursionError:
            return convert(parse_as_written(document))

    needs_tree = wanted is not None or names is not None
    return Reader(StringType(), convert, None if needs_tree else convert_written)


def read_with_json(
    reader: Reader, wanted: Branches | None = None, *, merge_calls: bool = False
) -> Callable[[Column | str], Column]:
    """Like ``read_xml``, but one parse gives both the reader's ``value`` and the ``json_text``.

    The reader sees elements with their namespaces resolved, and can ask for attributes that have
    no prefix. The JSON has names as written, so an undeclared prefix makes only ``value`` null.
    """
    as_written = json_text(wanted)
    convert = json_text(wanted, _WRITTEN_NAMES).read
    read_value = document_reader(reader)
    read_json = document_reader(as_written, namespaces=False)

    def read_tree(root: Element) -> tuple[Any, str]:
        text = convert(root)
        for element in root.iter():
            element.tag = _RESOLVED_NAMES[element.tag]
        return reader.read(root), text

    def read_both(document: bytes) -> tuple[Any, str] | None:
        if document.count(b"<") <= _MAX_SHARED_PARSE_TAGS:
            with suppress(ExpatError):
                return read_tree(parse_with_full_names(document))
        text = read_json(document)
        return None if text is None else (read_value(document), text)

    both = struct_of(value=reader, json_text=as_written)._replace(
        read_written=read_both
    )
    return read_xml(both, namespaces=False, merge_calls=merge_calls)


def restore_json(converted: Column | str) -> Column:
    """The exact JSON text of a variant that was made from ``json_text``, or of a part of one."""

    def unfolded(text: Column) -> Column:
        exact = text
        for mark, meaning in UNESCAPE_REPLACEMENTS:
            exact = F.replace(exact, F.lit(mark), F.lit(meaning))
        return F.when(text.contains(_FOLD_OPENS), exact).otherwise(text)

    # The one-item array gives the text a name, so that the variant is written out once.
    return F.transform(F.array(F.to_json(converted)), unfolded)[0]


def fingerprint(*, unlike_children_commute: bool = False) -> Reader:
    """A SHA-256 digest that is equal for documents that differ only in how they were serialized.

    If ``unlike_children_commute``, order matters only among children of one name, as in JSON.
    """
    by_name = attrgetter("tag")

    def digest(root: Element) -> bytes:
        parts, found = [], [root]
        for element in found:
            text, children = element.text or "", element[:]
            for child in children:
                text += child.tail or ""
            if unlike_children_commute:
                children.sort(key=by_name)
            found += children
            # No XML can hold the characters that mark an element here and separate the parts below.
            parts += (f"\1{len(children)}", element.tag, text.strip(WHITE_SPACE))
            if attributes := element.items():
                parts += map("\0".join, sorted(attributes))
        return hashlib.sha256("\0".join(parts).encode()).digest()

    return Reader(BinaryType(), digest)


def _path_values(root: Element) -> list[tuple[str, str]]:
    values = []
    found = [(root, f"/{root.tag}[1]")]
    for element, path in found:
        if text := _trimmed_text(element):
            values.append((path, text))
        for name, value in element.items():
            if not _declares_namespace(name):
                values.append((f"{path}/@{name}", value))
        siblings: dict[str, int] = {}
        for child in element[:]:
            name = child.tag
            siblings[name] = place = siblings.get(name, 0) + 1
            found.append((child, f"{path}/{name}[{place}]"))
    return values


def _elements_with_paths(root: Element) -> list[tuple[Element, str, int]]:
    """Each element with its path of local names, and its place among siblings of that path."""
    found = [(root, _CHILD_PATHS["", root.tag], 1)]
    for element, path, _ in found:
        if len(element):
            siblings: dict[str, int] = {}
            for child in element[:]:
                child_path = _CHILD_PATHS[path, child.tag]
                siblings[child_path] = place = siblings.get(child_path, 0) + 1
                found.append((child, child_path, place))
    return found


@dataclass(slots=True)
class _NodeStats:
    """Running totals of one path's nodes, which are added document by document."""

    documents: int = 0
    nodes: int = 0
    max_place: int = 0
    filled: int = 0
    max_length: int = 0
    last_document: int = -1

    def add(self, document: int, value: str, place: int) -> None:
        self.nodes += 1
        if document != self.last_document:
            self.last_document = document
            self.documents += 1
        if place > self.max_place:
            self.max_place = place
        if value:
            self.filled += 1
            if len(value) > self.max_length:
                self.max_length = len(value)


def _stats_to_rows(totals: dict[str, _NodeStats]) -> list[tuple]:
    return [
        (
            path,
            total.documents,
            total.nodes,
            total.max_place,
            total.filled,
            total.max_length,
        )
        for path, total in totals.items()
    ]


def _aggregate_node_stats(
    documents: Iterator[Iterator[tuple[Element, str, int]]],
) -> Iterator[list[tuple]]:
    totals: dict[str, _NodeStats] = defaultdict(_NodeStats)
    for document, elements in enumerate(documents):
        for element, path, place in elements:
            totals[path].add(document, _trimmed_text(element), place)
            if attributes := element.items():
                siblings: dict[str, int] = {}
                for name, value in attributes:
                    if below := _ATTRIBUTE_PATHS[path, name]:
                        siblings[below] = place = siblings.get(below, 0) + 1
                        totals[below].add(document, value, place)
        if len(totals) >= _MAX_AGGREGATED_PATHS:
            yield _stats_to_rows(totals)
            totals.clear()
    if totals:
        yield _stats_to_rows(totals)


def _path_texts(root: Element) -> list[tuple[str, str]]:
    found = _elements_with_paths(root)
    return [
        (path, text) for element, path, _ in found if (text := _trimmed_text(element))
    ]


def _distinct_elements(root: Element) -> list[tuple[str, str, str]]:
    distinct = {}
    for element, path, _ in _elements_with_paths(root):
        tags = {child.tag: None for child in element[:]}
        distinct[
            path, _trimmed_text(element), _MEMBER_NAMES[tuple(element.keys()), *tags]
        ] = None
    return list(distinct)


# Every attribute and non-empty text, under a path with sibling positions: /a[1]/b[2]/@id.
PATH_VALUES = Reader(
    _struct_array_type(node_path=StringType(), node_value=StringType()), _path_values
)

# Every element and attribute, totalled over a few documents by its path of local names: /a/b/@id.
NODE_STATS = Reader(
    _struct_array_type(
        node_path=StringType(),
        document_count=LongType(),
        node_count=LongType(),
        max_per_parent=IntegerType(),
        filled_count=LongType(),
        max_length=IntegerType(),
    ),
    # A spent iterator lets go of its tree before the next document is parsed.
    lambda root: iter(_elements_with_paths(root)),
    combine=_aggregate_node_stats,
)

# Every non-empty text, under its element's path of local names.
PATH_TEXTS = Reader(
    _struct_array_type(node_path=StringType(), node_value=StringType()), _path_texts
)

# The distinct paths of local names at which the document has elements.
ELEMENT_PATHS = Reader(
    ArrayType(StringType()),
    lambda root: list({path: None for _, path, _ in _elements_with_paths(root)}),
)

# The distinct elements by path, text and `members`: the names of attributes and children, "@a /b".
ELEMENTS = Reader(
    _struct_array_type(
        node_path=StringType(), node_value=StringType(), members=StringType()
    ),
    _distinct_elements,
)


def attribute_values(name: str) -> Reader:
    """The values that an attribute takes on elements at any depth."""
    return Reader(
        ArrayType(StringType()),
        lambda root: [
            value for node in root.iter() if (value := node.get(name)) is not None
        ],
    )
