"""Detect and redact credentials.

Secrets with a known format are detected by regex. The rest are detected by entropy: a window slides
over each long run of a character class, and its Shannon entropy is compared with a threshold
calibrated on random strings of that class.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.texts import apply_text_udf


class SecretPattern(NamedTuple):
    """A regex rule whose ``value`` group is a secret if at least ``min_length`` characters long."""

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """A character set with its window size and the entropy threshold, in bits, for a finding."""

    name: str
    characters: str
    window: int
    min_entropy: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        8,
    ),
    SecretPattern("access", r"(?P<value>AKIA[A-Z0-9]+)", 16),
    SecretPattern("hex", r"(?P<value>[0-9a-f]{32,})", 32),
)

# About 95% of random windows in each class meet its entropy threshold.
CHARACTER_CLASSES = (
    CharacterClass("hex", "0-9a-fA-F", 20, 3.0),
    CharacterClass("base32", "A-Z0-9", 20, 3.45),
    CharacterClass("base64", "A-Za-z0-9+/_-", 24, 3.95),
)

# High-entropy false positives: numbers, UUIDs, word-based identifiers and paths,
# sequential characters, placeholders and Subresource Integrity hashes.
ALLOW_LIST = (
    r"\A[0-9_/+-]+\Z",
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"\A(?:[A-Z]?[a-z]{2,}+|[A-Z]++(?![a-z0-9])|[a-z]?[0-9]{1,8}+(?![A-Za-z0-9])|[_/+-])++\Z",
    r"(?i)abcdefgh|01234567",
    r"(?i)example|sample|dummy|placeholder|xxxxx",
    r"\Asha(1|256|384|512)-",
)


class Finding(NamedTuple):
    """A matched span in code points (end exclusive). The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    entropy: float | None


_FINDINGS_TYPE = pa.list_(
    pa.struct(
        zip(
            Finding._fields,
            (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64()),
        )
    )
)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window of the text, in O(1) time per window."""
    n_log_n = [
        count * math.log2(count) if count else 0.0 for count in range(window + 1)
    ]
    counts = Counter(text[:window])
    total = sum(n_log_n[count] for count in counts.values())
    yield (n_log_n[window] - total) / window
    for outgoing, incoming in zip(text, text[window:]):
        for char, delta in ((outgoing, -1), (incoming, 1)):
            total += n_log_n[counts[char] + delta] - n_log_n[counts[char]]
            counts[char] += delta
        yield (n_log_n[window] - total) / window


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules.

    A candidate is a maximal run of ``candidate_characters``. Candidates containing a match for an
    ``allow_list`` regex skip the entropy check. Matches from ``patterns`` are never suppressed.
    """

    patterns: tuple[SecretPattern, ...] = PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST
    candidate_characters: str = "A-Za-z0-9+/_-"

    def findings(self, text: str) -> list[Finding]:
        """Return the findings in a text, sorted by start, then by pattern and class order."""
        return sorted(
            [*self._announced(text), *self._random(text)], key=lambda f: f.start
        )

    def _announced(self, text: str) -> Iterator[Finding]:
        for kind, pattern, min_length in self.patterns:
            for match in re.finditer(pattern, text):
                if len(match["value"]) >= min_length:
                    yield Finding(kind, *match.span(), match.start("value"), None)

    def _random(self, text: str) -> Iterator[Finding]:
        min_window = min(
            (char_class.window for char_class in self.classes), default=len(text) + 1
        )
        for candidate in re.finditer(
            f"[{self.candidate_characters}]{{{min_window},}}", text
        ):
            if any(re.search(pattern, candidate[0]) for pattern in self.allow_list):
                continue
            reported_spans = set()
            for name, characters, window, min_entropy in self.classes:
                run_pattern = re.compile(f"[{characters}]{{{window},}}")
                for run in run_pattern.finditer(text, *candidate.span()):
                    max_entropy = max(window_entropies(run[0], window))
                    if max_entropy >= min_entropy and run.span() not in reported_spans:
                        reported_spans.add(run.span())
                        yield Finding(
                            f"entropy_{name}", *run.span(), run.start(), max_entropy
                        )


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, an array of ``Finding`` sorted by start.

    Each pattern reports its leftmost non-overlapping matches, excluding those that are too short. A
    character class run is reported in full, under the first class for which one of its windows
    meets the entropy threshold. Findings of different kinds may overlap.

    Returns one row per input row, including duplicates and null IDs. Null and empty texts have no
    findings. Empty input produces empty output. Runs in time linear in the text, with no shuffle.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(rules.findings, texts.to_pylist()), _FINDINGS_TYPE)

    return docs.select(
        "doc_id", apply_text_udf(scan_batch, _FINDINGS_TYPE).alias("findings")
    )


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, using a single mask for overlapping secrets.

    In assignments, only the value is redacted. ``n_chars``, if present, is recomputed for redacted
    rows. Everything else passes through unchanged, including null texts and duplicate rows.
    """

    def redact_text(text: str) -> str | None:
        parts, cursor = [], 0
        for start, end in sorted((f.value_start, f.end) for f in rules.findings(text)):
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(redact_text, texts.to_pylist()), pa.string())

    redacted_row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.col("redacted").isNull(), F.col("row")).otherwise(
        redacted_row
    )
    with_redacted = docs.select(
        F.struct("*").alias("row"),
        apply_text_udf(redact_batch, pa.string()).alias("redacted"),
    )
    return with_redacted.select(output_row.alias("row")).select("row.*")
