import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    document,
    make_documents,
    edge_case_documents,
    generate_text,
    write,
)
from tests.support import assert_rows
from tradeloom.llm.host_quality import (
    fit_beta_prior,
    evaluate_quality_by_host,
    compute_text_metrics,
)
from tradeloom.llm.jobs import quality_by_host

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_metrics(doc_id, text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_brute_force(spark, tmp_path, sample):
    texts = [
        "a",
        "a a",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\n\n \nx\r\nx\n \n",
        "<#> " * 60,
    ]
    rows = [
        *sample("sf0.01")[1],
        *edge_case_documents(),
        *make_documents([*texts, "go " * 200_000], 5000),
    ]
    result = quality_by_host(spark, write(tmp_path, "documents", rows))
    assert_rows(
        result.select(result.columns[:7]), [expected_metrics(*row[:2]) for row in rows]
    )
    assert result.where("base_failed AND kept").count() == 0
    assert result.where("kept").count() > 0.75 * len(rows)


def test_drops_passing_pages_of_low_quality_host_unless_host_is_small(scattered, frame):
    host_stats = {f"good{n}": (30, n % 7) for n in range(30)} | {
        "spam": (40, 34),
        "tiny": (3, 2),
    }
    rows = [
        document(
            n,
            generate_text(n, 5 if n < num_failures else 60),
            source=host and f"http://{host}.test/{n}",
        )
        for host, (num_pages, num_failures) in (host_stats | {None: (20, 19)}).items()
        for n in range(num_pages)
    ]
    result = evaluate_quality_by_host(
        frame(rows), F.try_parse_url("source", F.lit("HOST"))
    )
    retained = Counter(row.host for row in result.collect() if row.kept)
    assert (
        retained["good1.test"],
        retained["spam.test"],
        retained["tiny.test"],
        retained[None],
    ) == (29, 0, 1, 1)


def test_fit_beta_prior_recovers_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 4000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts_df = spark.createDataFrame(
        np.stack([sizes, failures], axis=1), ["documents", "failures"]
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((0.2, 10), rel=0.1)


def test_empty_table_and_no_python_udfs_in_plan(frame):
    assert evaluate_quality_by_host(frame([])).collect() == []
    assert (
        "Python"
        not in compute_text_metrics(frame([]), "source")
        ._jdf.queryExecution()
        .toString()
    )
