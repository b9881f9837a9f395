"""Property-based tests comparing the XML readers to a DOM parser on valid and corrupted input."""

import json
from unittest.mock import patch
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tests.brute_force import data
from tests.brute_force.data import group
from tests.samples import make_raw_df
from tests.support import collect_rows
from tradeloom.functions.xml_readers import (
    TAG,
    Path,
    each,
    parse_as_written,
    read_xml,
    struct_of,
)
from tradeloom.functions.xml_trees import (
    NODE_STATS,
    attribute_values,
    json_text,
    read_with_json,
)
from tradeloom.operators.documents import DOCUMENT_COLUMN, with_document_and_digest

NAMES = strategies.sampled_from(["a", "b", "B", "p:b"])
ATTRIBUTES = strategies.sampled_from(
    ["", "", ' i="1"', ' xmlns="urn:x"', ' xmlns:p="urn:x"']
)
TEXTS = strategies.sampled_from(
    [" ", "x", "&lt;", "<![CDATA[ y]]>", "<!--z-->", "\r\n"]
)


def elements(content):
    parts = strategies.tuples(
        NAMES, ATTRIBUTES, strategies.lists(content, max_size=3).map("".join)
    )
    return parts.map(lambda part: "<{0}{1}>{2}</{0}>".format(*part))


DOCUMENTS = elements(strategies.recursive(TEXTS, elements, max_leaves=6))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    docs=strategies.lists(DOCUMENTS, min_size=20, max_size=30),
    index=strategies.integers(0, 30),
)
def test_readers_match_dom_parser(spark, docs, index):
    # Deliberately corrupt the second half by deleting one character from each document.
    texts = docs + [text[:index] + text[index + 1 :] for text in docs]
    parsed_df = with_document_and_digest(make_raw_df(spark, *texts)).select(
        "trade_msg",
        F.to_json(DOCUMENT_COLUMN),
        "digest",
        read_xml(TAG)("trade_msg").isNotNull(),
        read_xml(each(Path("urn:x") / "b"))("trade_msg"),
    )
    rows = collect_rows(parsed_df)
    for text, converted, _, is_well_formed, matches in rows:
        root, raw_root = data.parse(text), data.parse(text, namespaces=False)
        assert is_well_formed == (root is not None)
        assert matches == (
            root and [data.own_text(b) for b in data.find(root, "b", "urn:x")]
        )
        expected = raw_root and {raw_root.tagName: data.to_json(raw_root)}
        assert (converted and json.loads(converted)) == expected
    by_json, by_digest = (group(rows, lambda row, i=i: row[i]) for i in (1, 2))
    assert list(by_json.values()) == list(by_digest.values())


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(text=DOCUMENTS, depth=strategies.sampled_from([0, 0, 198, 199, 200]))
def test_streaming_json_conversion_matches_tree_conversion(text, depth):
    document = ("<d>" * depth + text + "</d>" * depth).encode()
    reader = json_text()
    assert reader.read_written(document) == reader.read(parse_as_written(document))


def read_locally(udf, *texts):
    """Evaluate a UDF on a single batch of strings without Spark."""
    return pa.chunked_array(udf.func([pa.array(texts, pa.string())])).to_pylist()


# Synthetic declarations. The last four are well-formed XML but violate namespace rules.
DECLARATIONS = strategies.sampled_from(
    [
        "",
        ' xmlns="" xml:lang="en"',
        ' i="0" xmlns="urn:x" xmlns:p="urn:x" p:i="2"',
        ' xmlns:p="http://example.org/y" xmlns="urn:y"',
        f' xmlns="urn:{"long" * 100}"',
        ' xmlns:p="urn:x" xmlns:q="urn:x" p:i="1" q:i="2"',
        ' xmlns:p=""',
        ' xmlns="urn:}x"',
        ' q:i="1"',
    ]
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    inner=DOCUMENTS,
    declarations=DECLARATIONS,
    depth=strategies.sampled_from([0, 0, 199, 200]),
    projection=strategies.sampled_from([None, {"b": None, "p:b": {"a": None}}]),
)
def test_shared_parse_matches_separate_parses(inner, declarations, depth, projection):
    text = f"<a{declarations}>{'<b>' * depth}{inner}{'</b>' * depth}</a>"
    reader = struct_of(
        root=TAG,
        tags=each(Path() / "*/*", TAG),
        texts=each(Path("urn:x") / "b"),
        attributes=attribute_values("i"),
    )
    [result] = read_locally(read_with_json(reader, projection), text)
    [expected_json] = read_locally(
        read_xml(json_text(projection), namespaces=False), text
    )
    assert [result["value"]] == read_locally(read_xml(reader), text)
    assert json.loads(result["json_text"]) == json.loads(expected_json)


def test_read_with_json_parses_only_once():
    text = '<p:a xmlns:p="urn:x" xmlns="urn:x"><b xmlns=""/></p:a>'
    with (
        patch.object(expat, "ParserCreate", wraps=expat.ParserCreate) as event_parsers,
        patch.object(
            ElementTree, "XMLParser", wraps=ElementTree.XMLParser
        ) as tree_parsers,
    ):
        [result] = read_locally(read_with_json(each(Path() / "*", TAG)), text)
    assert (
        result["value"] == ["b"]
        and event_parsers.call_count + tree_parsers.call_count == 1
    )


def test_node_stats_are_flushed_early_for_high_cardinality_paths():
    children = "".join(f"<c{i}/>" for i in range(4_999))
    texts = [f"<{root}>{children}</{root}>" for root in "abcde"]
    stats = read_locally(read_xml(NODE_STATS, namespaces=False), *texts)
    assert [rows and len(rows) for rows in stats] == [10_000, 10_000, 5_000, None, None]


def test_full_document_is_converted_without_building_a_tree(spark):
    convert = read_xml(json_text()._replace(read=None), namespaces=False)
    raw_df = make_raw_df(spark, "<a>x<b/>y</a>", "<!DOCTYPE a><a/>", "<a>")
    expected = [('{"a": {"b": null, "#text": "xy"}}',), (None,), (None,)]
    assert collect_rows(raw_df.select(convert("trade_msg"))) == expected
