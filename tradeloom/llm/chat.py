"""Chat formatting for logs that store a full snapshot of a conversation each time it grows.

Many snapshots in such a log are prefixes of a longer one. Training on all of them would overweight
early turns, so only the maximal conversations are rendered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.texts import text_or_empty
from tradeloom.operators.joins import broadcast_if_small
from tradeloom.operators.ordering import with_running_sum
from tradeloom.sources.workspace import stored

UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around a turn and between its role and text. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, turn: Column) -> Column:
        """Render one turn from a struct of ``role`` and ``text``."""
        opening, separator, closing = map(
            F.lit, (self.opening, self.separator, self.closing)
        )
        return F.concat(opening, turn["role"], separator, turn["text"], closing)

    def trained_spans(self, turns: Column) -> Column:
        """Return the spans of ``trained_role`` text in the rendered turns, including ``closing``."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            end = acc["end"] + F.length(self.render(turn))
            start = end - F.length(turn["text"]) - len(self.closing)
            appended = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return F.struct(end.alias("end"), spans.alias("spans"))

        empty_spans = (
            F.array().cast("array<struct<start: int, end: int>>").alias("spans")
        )
        return F.aggregate(
            turns, F.struct(F.lit(0).alias("end"), empty_spans), accumulate_spans
        )["spans"]


def _with_turn_key(turns_df: DataFrame) -> DataFrame:
    """Add a ``turn_key`` sort key that includes a digest of the turn's content."""
    role = F.coalesce(F.col("role"), F.lit(UNKNOWN_ROLE))
    content = F.concat_ws(":", F.length(role), role, text_or_empty())
    turn_key = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").alias("turn"),
        F.substring(F.unhex(F.sha2(content, 256)), 1, 16).alias("digest"),
    )
    return turns_df.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        turn_key.alias("turn_key"),
        role.alias("role"),
        text_or_empty().alias("text"),
    )


def _drop_prefix_conversations(indexed_df: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop those that are a prefix of a longer one."""
    # A prefix hash is the sum of 96-bit hashes of each turn's position and digest, so it can be
    # computed as a running sum across tasks.
    hash_cols = F.col("place"), F.col("turn_key")["digest"]
    turn_hash = F.xxhash64(*hash_cols).cast("decimal(19,0)") * (1 << 32) + F.hash(
        *hash_cols
    )
    hashes_df = indexed_df.select(
        "conv_id", "place", turn_hash.cast("decimal(38,0)").alias("step")
    )

    cumulative_df = with_running_sum(
        hashes_df, ["conv_id"], ["place"], "prefix", F.col("step")
    )
    prefixes_df = cumulative_df.where("place > 0").select(
        F.col("place").alias("n_turns"), "prefix"
    )
    # Using an aggregate as a join key stops Spark from pushing the join below the deduplication.
    n_turns = F.max("n_turns").alias("n_turns")
    return (
        hashes_df.groupBy("conv_id")
        .agg(F.count("*").alias("n_turns"), F.sum("step").alias("prefix"))
        .groupBy("prefix")
        .agg(n_turns, F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(prefixes_df.distinct().hint("merge"), ["n_turns", "prefix"], "left_anti")
        .drop("prefix")
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the conversations in a log that are not a prefix of a longer one.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are compared by
    their roles and texts in turn order, regardless of the turn numbers themselves. Duplicate
    conversations collapse to the one with the smallest id, and ``n_copies`` counts them.

    The result has ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``,
    the code point ranges of ``text`` on which to compute the loss. A conversation with more than
    ``turns_per_part`` turns is split across rows, numbered by ``part`` from 0, so no task has to
    hold all of it in memory. Text is shuffled once; all other steps operate on digests.

    Duplicate rows count once. Distinct rows with the same turn number are all kept, ordered by
    digest, and rows without a turn number sort last. A null role becomes ``unknown`` and null text
    becomes an empty string. Rows without a ``conv_id`` are dropped. Empty input gives empty output.
    """
    keyed_df = _with_turn_key(turns_df)
    key_cols = ["conv_id", "turn_key"]
    digests_df = keyed_df.select(*key_cols).distinct()
    indexed_df = with_running_sum(
        digests_df, ["conv_id"], ["turn_key"], "place", F.lit(1)
    )
    indexed_df = stored(
        indexed_df.withColumn("part", F.floor(F.col("place") / turns_per_part))
    )

    parts_df = indexed_df.where(F.col("place") % turns_per_part == 0).select(
        "conv_id", "part"
    )
    deduped_parts_df = parts_df.join(_drop_prefix_conversations(indexed_df), "conv_id")
    overflow_df = broadcast_if_small(
        indexed_df.where("part > 0").drop("place"), row_bytes=96
    )
    grouped_df = (
        keyed_df.join(overflow_df, key_cols, "left")
        .groupBy("conv_id", F.zeroifnull("part").alias("part"))
        .agg(
            F.sort_array(F.collect_set(F.struct("turn_key", "role", "text"))).alias(
                "turns"
            )
        )
    )
    text = F.array_join(F.transform("turns", template.render), "").alias("text")
    spans = template.trained_spans(F.col("turns")).alias("trained_spans")
    return grouped_df.join(deduped_parts_df, ["conv_id", "part"]).select(
        "conv_id", "part", "n_turns", "n_copies", text, spans
    )
