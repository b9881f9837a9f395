"""License detection using a generalized suffix automaton.

The automaton indexes every contiguous word sequence in the license templates. A single pass over a
text computes its matching statistics: the longest match ending at each word. Long matches are then
chained, so a notice is detected even if its names, years or versions differ from the template.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tradeloom.llm.license_texts import PHRASES, TEMPLATES
from tradeloom.llm.texts import TokenizedTexts, apply_text_udf, to_struct_array

_PHRASE_TYPE = pa.struct({"label": pa.string(), "start": pa.int64()})
_NOTICE_TYPE = pa.struct(
    {
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
    }
)
_SCAN_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "phrases": pa.list_(_PHRASE_TYPE),
        "notices": pa.list_(_NOTICE_TYPE),
        "coverage": pa.float64(),
    }
)


class SuffixAutomaton:
    """Automaton that accepts every substring of the given non-negative token ID sequences.

    Each state represents the substrings that share the same end positions, stored in ``ends``.
    ``length`` holds the length of each state's longest substring and ``link`` its suffix link.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        state, prefix_states = 0, []
        for sequence_id, sequence in enumerate(sequences):
            for end, token in enumerate(sequence, start=1):
                state = self._extend(state, token)
                prefix_states.append((state, (sequence_id, end)))
            state = self._extend(state, -1 - sequence_id)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, position in prefix_states:
            for suffix in self.suffixes(state):
                self.ends[suffix].append(position)

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.moves) - 1

    def _extend(self, state: int, token: int) -> int:
        new_state = self._add_state({}, 0, self.length[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            target = self.link[new_state] = self.moves[state][token]
            if self.length[target] > self.length[state] + 1:
                transitions = dict(self.moves[target])
                clone = self._add_state(
                    transitions, self.link[target], self.length[state] + 1
                )
                self.link[target] = self.link[new_state] = clone
                while state >= 0 and self.moves[state].get(token) == target:
                    self.moves[state][token] = clone
                    state = self.link[state]
        return new_state

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield the state and its suffix-link ancestors, excluding the root."""
        while state > 0:
            yield state
            state = self.link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions, state, length = self.moves, 0, 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = self.link[state]
                length = self.length[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length


class _Chain(NamedTuple):
    """A chain of matches in the same order in text and template, with its covered word count."""

    covered: int
    start: int
    end: int
    template_end: int


def _chain_matches(
    matches: dict[tuple[int, int], int], max_gap: int
) -> Iterator[_Chain]:
    """Yield the best chain ending at each match in ``{(text_start, template_start): length}``."""
    active_chains: list[_Chain] = []
    for (start, template_start), length in sorted(matches.items()):
        end = start + length
        template_end = template_start + length
        active_chains = [
            chain for chain in active_chains if start - chain.end <= max_gap
        ]
        best = _Chain(length, start, end, template_end)
        for chain in active_chains:
            gain = min(length, end - chain.end, template_end - chain.template_end)
            if gain > 0:
                best = max(
                    best, _Chain(chain.covered + gain, chain.start, end, template_end)
                )
        active_chains.append(best)
        yield best


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    def is_word_char(chars: np.ndarray) -> np.ndarray:
        return (chars > 0x7F) | (chars - ord("a") < 26) | (chars - ord("0") < 10)

    return TokenizedTexts(pc.ascii_lower(texts), is_word_char)


class LicenseScanner:
    """Scanner for license ``templates`` and ``phrases``, both given as ``(label, text)`` pairs.

    Phrases must match word for word. A template is detected when in-order matches of at least
    ``min_match`` words, at most ``max_gap`` words apart, cover at least ``min_coverage`` of it.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        phrases: Sequence[tuple[str, str]] = PHRASES,
        min_match: int = 3,
        max_gap: int = 12,
        min_coverage: float = 0.85,
    ):
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        entries = [*templates, *phrases]
        words = _tokenize(pa.array([text for _, text in entries], pa.string()))
        tokens, vocabulary = pd.factorize(words.hashes())
        sequences = [
            tokens[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        if not all(sequences):
            raise ValueError("every template and phrase needs a word")
        self.vocabulary = pd.Index(vocabulary)
        self.labels = [label for label, _ in entries]
        self.sizes = list(map(len, sequences))
        self.needed = [min(min_match, size) for size in self.sizes[: len(templates)]]
        self.needed += self.sizes[len(templates) :]
        self.first_phrase = len(templates)

        # Per state, map the end positions of sufficiently long suffixes to the max match length.
        self.automaton = automaton = SuffixAutomaton(sequences)
        self.places: list[dict[tuple[int, int], int]] = [{} for _ in automaton.moves]
        for state, max_lengths in enumerate(self.places):
            for suffix in automaton.suffixes(state):
                for entry, end in automaton.ends[suffix]:
                    if automaton.length[suffix] >= self.needed[entry]:
                        max_lengths.setdefault((entry, end), automaton.length[suffix])

    def scan(self, texts: pa.Array) -> pa.Array:
        """Scan a batch of texts and return one result struct per text."""
        words = _tokenize(texts)
        tokens, text_ids = (
            self.vocabulary.get_indexer(words.hashes()),
            words.text_numbers(),
        )
        # Out-of-vocabulary words reset the automaton, so only scan runs of in-vocabulary words.
        continues_run = np.pad(
            (tokens[1:] >= 0) & (tokens[:-1] >= 0) & (np.diff(text_ids) == 0), 1
        )
        starts = np.flatnonzero((tokens >= 0) & ~continues_run[: len(tokens)])
        ends = np.flatnonzero((tokens >= 0) & ~continues_run[1 : len(tokens) + 1]) + 1
        long_enough = ends - starts >= min(self.needed, default=1)
        runs = np.stack([text_ids[starts], starts, ends], axis=1)[long_enough].tolist()

        tokens, bounds = tokens.tolist(), words.bounds.tolist()
        findings = [([], [], 0.0)] * len(texts)
        for text_id, group in groupby(runs, key=lambda run: run[0]):
            token_runs = (
                (start - bounds[text_id], tokens[start:end]) for _, start, end in group
            )
            findings[text_id] = self._findings(self._matches(token_runs))
        return to_struct_array([np.diff(bounds), *zip(*findings)], _SCAN_TYPE)

    def _matches(self, runs: Iterable[tuple[int, list[int]]]) -> dict[int, dict]:
        """Return maximal matches per template or phrase: ``{(start, entry_start): length}``."""
        matches = defaultdict(dict)
        for offset, tokens in runs:
            statistics = self.automaton.matching_statistics(tokens)
            for end, (state, longest_match) in enumerate(statistics, start=offset + 1):
                for (entry, entry_end), max_length in self.places[state].items():
                    if (length := min(longest_match, max_length)) >= self.needed[entry]:
                        matches[entry][end - length, entry_end - length] = length
        return matches

    def _findings(self, matches: dict[int, dict]) -> tuple[list, list, float]:
        phrases, candidates, max_coverage = [], [], 0.0
        for entry, entry_matches in matches.items():
            if entry >= self.first_phrase:
                phrases += [(self.labels[entry], start) for start, _ in entry_matches]
                continue
            for chain in _chain_matches(entry_matches, self.max_gap):
                coverage = chain.covered / self.sizes[entry]
                max_coverage = max(max_coverage, coverage)
                if coverage >= self.min_coverage:
                    notice = self.labels[entry], chain.start, chain.end, coverage
                    candidates.append((-chain.covered * coverage, notice))

        notices, covered_positions = [], set()
        for _, notice in sorted(candidates):
            if covered_positions.isdisjoint(span := range(*notice[1:3])):
                covered_positions.update(span)
                notices.append(notice)
        return (
            *(sorted(hits, key=lambda x: (x[1], x)) for hits in (phrases, notices)),
            max_coverage,
        )


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``phrases``, ``notices`` and ``coverage`` for each row.

    A word is a run of ASCII letters (case-insensitive), digits and non-ASCII characters. Positions
    are zero-based word offsets. ``phrases`` lists the ``label`` and ``start`` of each phrase match.
    ``notices`` lists the ``label``, ``start``, exclusive ``end`` and ``coverage`` of each detected
    template. Overlaps are resolved by highest covered word count times coverage, with ties broken
    by label. ``coverage`` is the maximum over all templates, including those below the threshold.

    Returns one row per input row, including duplicates and null IDs. Null and empty texts have zero
    words, and empty input produces empty output. Runs in time linear in the text, with no shuffle.
    """
    scan_col = apply_text_udf((scanner or LicenseScanner()).scan, _SCAN_TYPE)
    return docs.select("doc_id", scan_col.alias("scan")).select("doc_id", "scan.*")
