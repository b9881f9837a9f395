"""Document-level and host-level quality filtering.

If most of a host's pages fail the rules, its passing pages are rejected too. Small hosts have
noisy failure rates, so each rate is shrunk towards a beta prior fitted to all hosts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.columns import with_columns_no_pushdown
from tradeloom.llm.skew import salted_join
from tradeloom.llm.texts import WORD_PATTERN, text_or_empty
from tradeloom.sources.workspace import stored, stored_with_count

_SYMBOL = r"[#*$%&|<>]"
_TRIGRAM_FIELDS = ("first", "second", "third")
# Bounds on the prior's effective sample size, in documents. The moment estimate is 0 when each host
# is all passes or all failures, and infinite when hosts differ only by sampling noise.
_PRIOR_STRENGTH = (2.0, 1000.0)


def default_rules() -> dict[str, Column]:
    """Return failure predicates over the ``compute_text_metrics`` columns, keyed by rule name."""
    n_words = F.col("n_words")
    n_chars = F.col("word_chars")
    return {
        "too_short": n_words < 50,
        "repeated_phrases": 100 * F.col("n_repeat_words") > 50 * n_words,
        "repeated_lines": 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
        "symbols": 100 * F.col("n_symbols") > 10 * n_chars,
    }


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their position (``place``), sorted so duplicates are adjacent."""
    count = F.size(words) - (len(_TRIGRAM_FIELDS) - 1)
    columns = [
        F.slice(words, i + 1, count).alias(name)
        for i, name in enumerate(_TRIGRAM_FIELDS)
    ]
    positions = F.sequence(F.lit(1), count).alias("place")
    return F.when(count > 1, F.sort_array(F.arrays_zip(*columns, positions)))


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the words covered by duplicate trigrams. The input must be sorted."""

    def get_duplicate_positions(a: Column, b: Column) -> Column:
        first_eq, second_eq, third_eq = (a[name] == b[name] for name in _TRIGRAM_FIELDS)
        positions = [
            gram["place"] + i for gram in (a, b) for i in range(len(_TRIGRAM_FIELDS))
        ]
        # Compare the last word first, since adjacent sorted trigrams differ there most often.
        return F.when(third_eq & second_eq & first_eq, F.array(*positions)).otherwise(
            F.array()
        )

    previous, current = (
        F.slice(trigrams, start, F.size(trigrams) - 1) for start in (1, 2)
    )
    positions = F.flatten(F.zip_with(previous, current, get_duplicate_positions))
    return F.when(trigrams.isNull(), 0).otherwise(F.size(F.array_distinct(positions)))


def compute_text_metrics(docs: DataFrame, host: Column | str) -> DataFrame:
    """Return ``doc_id``, ``host`` and text metrics, computed independently for each row.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, and
    ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    in trigrams that occur more than once. Null text is treated as empty.
    """
    host = F.col(host) if isinstance(host, str) else host
    df = with_columns_no_pushdown(
        docs.select("doc_id", host.alias("host"), text_or_empty().alias("text")),
        words=F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    df = with_columns_no_pushdown(df, windows=_sorted_trigrams(F.col("words")))
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    return df.select(
        "doc_id",
        "host",
        *[metric.cast("long").alias(name) for name, metric in metrics.items()],
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to per-host ``failures`` and ``documents``, returning (mean, strength).

    Uses Kleinman's method-of-moments estimator. Overdispersion relative to the binomial indicates
    real differences between hosts, and greater overdispersion gives a weaker prior.
    """
    size = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sq_rates = hosts.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(size * size),
        F.sum(failures**2 / size),
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    mean = n_failed / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_docs == n_hosts or mean in (0, 1):
        return mean, min_strength
    dispersion = (weighted_sq_rates - n_docs * mean**2) / (mean * (1 - mean))
    correlation = (dispersion - (n_hosts - 1)) / (
        n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return mean, min(max(strength, min_strength), max_strength)


def evaluate_hosts(evaluated_df: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return ``documents``, smoothed ``host_failure_rate`` and ``host_accepted`` per ``host``."""
    hosts = stored(
        evaluated_df.groupBy("host").agg(
            F.count("*").alias("documents"),
            F.count_if(F.size("failed_rules") > 0).alias("failures"),
        )
    )
    mean, strength = fit_beta_prior(hosts)
    rate = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    accepted = (rate <= max_failure_rate).alias("host_accepted")
    return hosts.select("host", "documents", rate.alias("host_failure_rate"), accepted)


def evaluate_quality_by_host(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, Column] | None = None,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Apply the quality rules to each document and join the host-level results.

    For web pages, ``host`` may be an expression such as ``try_parse_url(url, 'HOST')``. The result
    has the ``compute_text_metrics`` columns plus ``failed_rules``, ``host_failure_rate``,
    ``host_accepted`` and ``kept``, which is true if the document passes every rule and its host's
    smoothed failure rate is at most ``max_failure_rate``.

    Every row is evaluated and counted, including duplicates and rows with null ids. Documents with
    a null host skip the host check. Empty input gives empty output. Texts are read once and never
    shuffled; host results are joined to the materialized metrics, with skewed host keys salted.
    """
    rules = default_rules() if rules is None else rules
    names = F.array(*[F.when(fails, name) for name, fails in rules.items()]).cast(
        "array<string>"
    )
    evaluated_df = compute_text_metrics(docs, host).withColumn(
        "failed_rules", F.array_compact(names)
    )
    evaluated_df, n_docs = stored_with_count(evaluated_df, F.count("*"))
    hosts = evaluate_hosts(
        evaluated_df.where(F.col("host").isNotNull()), max_failure_rate
    )
    return (
        salted_join(evaluated_df, hosts, "host", "documents", n_docs, "left")
        .select(*evaluated_df.columns, "host_failure_rate", "host_accepted")
        .fillna({"host_accepted": True})
        .withColumn("kept", F.col("host_accepted") & (F.size("failed_rules") == 0))
    )
