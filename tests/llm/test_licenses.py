import re

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import make_documents, edge_case_documents, generate_text, write
from tests.support import assert_rows, assert_schema
from tradeloom.llm.jobs import license_report
from tradeloom.llm.license_texts import PHRASES
from tradeloom.llm.licenses import LicenseScanner, SuffixAutomaton, scan_licenses

tokens = st.lists(st.integers(0, 2), max_size=14)


@given(st.lists(tokens, max_size=4), tokens)
def test_matching_statistics_match_brute_force(sequences, text):
    def find_occurrences(pattern):
        return [
            (sequence_id, end)
            for sequence_id, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
            if pattern and sequence[end - len(pattern) : end] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), start=1):
        assert length == max(
            (n for n in range(end + 1) if find_occurrences(text[end - n : end])),
            default=0,
        )
        assert sorted(automaton.ends[state]) == find_occurrences(
            text[end - length : end]
        )


def expected_phrase_stats(doc_id, text):
    lower_text = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_text)
    tokenized_phrases = [(label, phrase.lower().split()) for label, phrase in PHRASES]
    matches = [
        (i, label)
        for i in range(len(words))
        for label, phrase in tokenized_phrases
        if words[i : i + len(phrase)] == phrase
    ]
    first_word, last_word = (matches[0][0], matches[-1][0]) if matches else (None, None)
    labels = ",".join(sorted({label for _, label in matches}))
    return doc_id, len(words), len(matches), first_word, last_word, labels


def test_phrase_stats_match_brute_force(spark, tmp_path, sample):
    texts = [
        "cc cc_BY by CC-by",
        "general public",
        "license",
        "cc",
        "by",
        "éall rights reserved",
    ]
    texts += ["ALL\nRIGHTS...reserved " * 5000, "the GNU Lesser General Public License"]
    rows = [
        *sample("sf0.01")[1],
        *edge_case_documents(),
        *make_documents(texts, start=5000),
    ]
    report_df = license_report(spark, write(tmp_path, "documents", rows))
    assert_schema(
        report_df,
        """doc_id long, n_words long, n_base long, first_word long, last_word long,
        base_labels string, labels string, score double""",
    )
    assert_rows(
        report_df.drop("labels", "score"),
        [expected_phrase_stats(*row[:2]) for row in rows],
    )
    for row in report_df.collect():
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert 0 <= row.score <= 1


def test_modified_notice_is_chained_into_single_span(frame):
    notice = """is free software; you can redistribute it and/or modify it under the terms of the
        GNU Lesser General Public License as published by the Free Software Foundation (see COPYING
        for details); either version 2.1 of the License, or (at your option) any later version."""
    texts = [
        f"{generate_text(1, 30)} {notice} {generate_text(2, 30)} Released under the MIT License.",
        generate_text(3, 9),
    ]
    licensed_row, clean_row = (
        scan_licenses(frame(make_documents(texts))).orderBy("doc_id").collect()
    )
    num_words = len(re.findall(r"\w+", notice))
    expected_spans = [
        ("lgpl", 30, 30 + num_words),
        ("mit", 61 + num_words, 65 + num_words),
    ]
    assert [match[:3] for match in licensed_row.notices] == expected_spans
    assert 0.9 < licensed_row.notices[0].coverage < 1
    assert (clean_row.notices, clean_row.coverage) == ([], 0)


def test_out_of_order_or_distant_matches_are_not_chained(frame):
    scanner = LicenseScanner([("abc", "a b c d e f")], [], max_gap=2)
    texts = ["a b c x x d e f", "a b c x x x d e f", "d e f a b c"]
    result = scan_licenses(frame(make_documents(texts)), scanner)
    assert_rows(result.select("doc_id", "coverage"), [(0, 1.0), (1, 0.5), (2, 0.5)])


def test_empty_table(frame):
    assert scan_licenses(frame([])).collect() == []
