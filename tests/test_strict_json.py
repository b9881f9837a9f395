"""Compare both JSON parsing functions against Python's parser on valid and corrupted input."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.samples import make_df
from tests.support import assert_rows
from tradeloom.functions.strict_json import with_json_fields, with_variant

LEAVES = ["0", "-1.50", "2E+3", "true", "null", '""', '"a, 1"', r'"\"{\\"', '"é:[1]"']


class RawJson(str):
    """Raw JSON text, as opposed to a decoded string value."""


def compact(value):
    if isinstance(value, tuple):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(item)}" for key, item in value)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value if isinstance(value, RawJson) else json.dumps(value, ensure_ascii=False)
    )


def parsed(text):
    """Return ``[value]``, with objects as tuples of key-value pairs, or ``[]`` for invalid JSON."""
    try:
        return [
            json.loads(
                text, parse_int=RawJson, parse_float=RawJson, object_pairs_hook=tuple
            )
        ]
    except ValueError:
        return []


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)

    def generate_json(depth):
        items = [
            generate_json(depth - 1) for _ in range(rng.randrange(4) if depth else 0)
        ]
        members = ", ".join(f'"{rng.choice("aAb")}" :{item}' for item in items)
        return rng.choice(
            [f"{{{members}}}"] * depth + [f"[{','.join(items)}]", rng.choice(LEAVES)]
        )

    def corrupt(text):
        index = rng.randrange(len(text) + 1)
        return (
            text[:index]
            + rng.choice(["", *'"\\,:[]{}01-.e '])
            + text[index + rng.randrange(2) :]
        )

    samples = [generate_json(3) for _ in range(1500)]
    return [
        text + " " * rng.choice([0, 2000])
        for text in [*samples, *map(corrupt, samples * 2)]
    ]


def test_extracted_fields_preserve_original_text(spark, texts):
    def expected_row(text):
        members = next(
            (dict(value) for value in parsed(text) if isinstance(value, tuple)), {}
        )
        values = map(members.get, "aA")
        return text, *(
            v if v is None or isinstance(v, str) else compact(v) for v in values
        )

    df = make_df(spark, zip(texts), "text string")
    assert_rows(
        with_json_fields(df, "text", {"lower": "a", "upper": "A"}),
        map(expected_row, texts),
    )


def test_variant_requires_exactly_one_json_value(spark, texts):
    df = with_variant(make_df(spark, zip(texts), "text string"), "value", "text")
    assert_rows(
        df.select("text", F.isnotnull("value")), [(t, bool(parsed(t))) for t in texts]
    )
