"""Synthetic documents for the corpus tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators also use, added to inputs to test for name collisions.
CLASHING_COLUMNS = """key row unit node score spans size count label rank host bytes verdict findings scan
    matches copies words place part turn_key seed offset kept weight""".split()

SYLLABLES = {
    "aa": "ka ki ku to ta mi no su ra he".split(),
    "bb": "sch ein ung ver ach lich öl über tz ge".split(),
    "cc": "ла ми до ре на ко ст вы пр же".split(),
}


def generate_text(seed, num_words, lang="aa"):
    """Generate deterministic text made of ``num_words`` synthetic words."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def document(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(texts, start=0):
    return [document(doc_id, text) for doc_id, text in enumerate(texts, start)]


def edge_case_documents():
    """Return rows with nulls in each column, empty and very long texts, duplicates and a reused ID."""
    duplicate_doc = document(9005, generate_text("twice", 80))
    return [
        document(9000, None),
        document(9001, ""),
        document(9002, " \t\r\n\x0b\x0c "),
        document(9003, generate_text("no lang", 70), lang=None),
        document(9004, generate_text("no source", 70), source=None),
        duplicate_doc,
        duplicate_doc,
        document(9006, generate_text("reused", 60)),
        document(9006, generate_text("reused again", 60)),
        document(None, generate_text("no id", 60)),
        document(None, generate_text("no id either", 60)),
        document(9007, generate_text("long", 250_000)),
        document(9008, "İß ǅ \U0001f600 a\x00b c d É" * 20),
        document(-(2**62), "12 34 ?!"),
        document(None, None, None, None),
    ]


def table(rows, schema=DOCUMENT_SCHEMA):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def with_clashing_columns(arrow_table):
    for name in CLASHING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(arrow_table), pa.string())
        )
    return arrow_table


def write(folder, name, rows, schema=DOCUMENT_SCHEMA):
    """Write rows to a dataset folder as a multi-file Parquet table, adding ``CLASHING_COLUMNS``."""
    rows = with_clashing_columns(table(rows, schema))
    (folder / f"{name}.parquet").mkdir()
    rows_per_file = len(rows) // 3 + 1
    for offset in range(0, len(rows) + 1, rows_per_file):
        pq.write_table(
            rows[offset : offset + rows_per_file],
            folder / f"{name}.parquet" / f"{offset}.parquet",
        )
    return str(folder)
