"""Mix sources to target weights using balanced sampling (Deville and Tille's cube method).

At a sampling rate of 1.4, every document in a source is included once, and a second time with
probability 0.4. Independent Bernoulli draws would miss the target due to sampling variance. The
cube method instead moves the inclusion probabilities to 0 or 1 along directions that preserve the
expected word and document counts, meeting both totals without biasing any document's inclusion.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.skew import salted_join
from tradeloom.llm.texts import WORD_PATTERN, document_key, text_or_empty
from tradeloom.operators.ordering import with_row_number
from tradeloom.sources.workspace import stored

# Balancing on word and document counts leaves at most this many undecided after the flight phase.
_NUM_CONSTRAINTS = 2
_EPSILON = 1e-9


def _null_space_direction(sizes: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Return a probability update direction that preserves both totals, given descending sizes.

    Offsets the largest document against the others so small ones remain for the landing phase.
    """
    direction = np.zeros(len(sizes))
    if sizes[0] == sizes[1] or sizes[1] == sizes[-1]:
        pair_start = int(sizes[0] != sizes[1])
        direction[pair_start : pair_start + 2] = 1, -1
        return direction
    weights = probs[1:] * (1 - probs[1:])
    weights /= weights.sum()
    centered = sizes - weights @ sizes[1:]
    direction[0] = 1
    direction[1:] = -weights * (
        1 + centered[1:] * centered[0] / (weights @ centered[1:] ** 2)
    )
    return direction


def run_flight_phase(
    sizes: np.ndarray, probs: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly round all but at most two probabilities, preserving expectations and both totals."""
    probs = probs.copy()
    while (
        len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > _NUM_CONSTRAINTS
    ):
        p = probs[undecided]
        direction = _null_space_direction(sizes[undecided], p)
        rate_up = direction / (1 - p)
        rate_down = direction / p
        step_pos = 1 / max(rate_up.max(), -rate_down.min())
        step_neg = 1 / max(rate_down.max(), -rate_up.min())
        p += direction * (
            step_pos if rng.random() * (step_pos + step_neg) < step_neg else -step_neg
        )
        probs[undecided] = np.where(abs(p - p.round()) < _EPSILON, p.round(), p)
    return probs


def run_landing_phase(sizes: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities, minimizing word count error, then document count error."""
    probs = probs.copy()
    undecided = np.flatnonzero((probs > 0) & (probs < 1))

    def rounding_error(outcome: tuple[int, ...]) -> tuple[float, float]:
        delta = outcome - probs[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    probs[undecided] = min(product((0, 1), repeat=len(undecided)), key=rounding_error)
    return probs


def _draw_balanced_sample(
    units: DataFrame, max_source_units: int, block_size: int, seed: int
) -> DataFrame:
    """Round each sampling unit's ``chance`` to 0 or 1, balanced within its source.

    Each source is hash-partitioned into blocks that run the flight phase independently. Undecided
    units are regrouped into fewer blocks each round. The landing phase runs once one block remains.
    """

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("words", "descending"), ("luck", "ascending")])
        sizes, probs = (
            block[name].to_numpy().astype(float) for name in ("words", "chance")
        )
        rng = np.random.default_rng(
            [abs(block[name][0].as_py()) for name in ("luck", "blocks")]
        )
        probs = run_flight_phase(sizes, probs, rng)
        if block["blocks"][0].as_py() == 1:
            probs = run_landing_phase(sizes, probs)
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probs)
        )

    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    units = units.withColumn("luck", F.xxhash64("key", "source", F.lit(seed)))
    decided_dfs, max_remaining = [], max_source_units
    while True:
        units = units.withColumn("blocks", F.ceil(F.col("remaining") / block_size))
        blocks = units.withColumn("block", F.pmod("luck", "blocks"))
        sampled = stored(
            blocks.groupBy("source", "block").applyInArrow(sample_block, blocks.schema)
        )
        decided_dfs.append(sampled.where(~is_undecided))
        if max_remaining <= block_size:
            return reduce(DataFrame.unionByName, decided_dfs)
        units = sampled.where(is_undecided).withColumn(
            "remaining", F.col("blocks") * _NUM_CONSTRAINTS
        )
        max_remaining = -(-max_remaining // block_size) * _NUM_CONSTRAINTS


def _assign_source_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        by_source = weights.groupBy(F.struct("source").alias("source"))
        weighted = sources.join(
            by_source.agg(F.max("weight").alias("weight")), "source", "left"
        )
        return weighted.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    ranked = with_row_number(
        sources, [F.asc_nulls_last("source.source")], "rank", start=0
    )
    weight_array = F.array(*[F.lit(float(weight)) for weight in weights])
    return ranked.withColumn("weight", weight_array[F.col("rank") % len(weights)]).drop(
        "rank"
    )


def _with_target_word_counts(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing excess until no source exceeds its cap."""
    size = F.col("source_size")
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > max_repeats * size
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(size),
            F.sum(F.when(is_capped, max_repeats * size).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(38,12)"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = F.least(
                weight * words_per_weight, (max_repeats * size).cast("double")
            )
            return sources.withColumn("target", target)
        words_per_weight = (share * total_words - capped_words) / float(uncapped_weight)
        prev_num_capped = num_capped


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_size: int = 512,
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    ``weights`` is either a DataFrame of ``source`` and ``weight`` (missing sources get zero weight)
    or a sequence assigned round-robin to the sources in code point order. A budget of ``share``
    times the corpus word count is allocated by weight. Each source is capped at ``max_repeats``
    times its own word count, and any excess is redistributed among the other sources.

    Returns each row's ``doc_id``, ``source``, ``size`` in words, per-source ``source_size`` and
    ``target``, ``copies``, and the join ``key`` for ``apply_mix``. A source deviates from its
    target by at most half a document, usually a small one. Sampling is deterministic given the rows
    and ``seed``. Each task holds at most roughly ``block_size`` rows, regardless of source size.

    A null source is treated as a separate source and sorts last. Null and empty texts have zero
    words. Rows with the same ID, text and source are all counted but sampled as a single unit. Null
    IDs are treated like any other ID. Empty input produces empty output.
    """
    if block_size < 4 * _NUM_CONSTRAINTS:
        raise ValueError(f"block_size must be at least {4 * _NUM_CONSTRAINTS}")
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    # Wrap the source in a struct for null-safe joins, since null struct fields compare as equal.
    source = F.struct(F.col("source").alias("source")).alias("source")
    units = stored(docs.groupBy(document_key().alias("key"), source, size).count())
    units = units.withColumn("words", F.col("size") * F.col("count"))

    agg_exprs = F.sum("words").alias("source_size"), F.count("*").alias("remaining")
    sources = stored(
        _assign_source_weights(units.groupBy("source").agg(*agg_exprs), weights)
    )
    max_source_units, total_units = (
        n or 0 for n in sources.agg(F.max("remaining"), F.sum("remaining")).first()
    )
    targets = _with_target_word_counts(sources, share, max_repeats)
    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    units = salted_join(units, targets, "source", "remaining", total_units)

    sampled = _draw_balanced_sample(
        units.withColumn("chance", rate % 1), max_source_units, block_size, seed
    )
    return sampled.withColumn("row", F.explode(F.sequence(F.lit(1), "count"))).select(
        "key.doc_id",
        "source.source",
        "size",
        "source_size",
        "target",
        (F.floor(rate) + F.col("chance").cast("long")).alias("copies"),
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row according to the plan, adding a 1-based ``copy`` column.

    An existing ``copy`` column is replaced; all other columns are unchanged.
    """
    selected = plan.where("copies > 0").select(
        F.struct("key", "source").alias("unit"), "copies"
    )
    join_key = F.struct(
        document_key().alias("key"), F.col("source").alias("source")
    ).alias("unit")
    return (
        docs.drop("copy")
        .select(join_key, F.struct("*").alias("row"))
        .join(stored(selected.distinct()), "unit")
        .select("row.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    )
