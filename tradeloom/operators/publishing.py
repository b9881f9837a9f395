"""Build messages for publishing: render templates, assign timestamps and wrap in envelopes."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.times import MICROS_PER_SECOND
from tradeloom.operators.envelopes import PAYLOAD_KEY, TIME_KEY, TRADES_TOPIC
from tradeloom.operators.joins import broadcast_if_small
from tradeloom.operators.ordering import with_row_number

# Placeholder for the trade number in templates.
TRADE_NUMBER_TOKEN = "12345678"


@dataclass(frozen=True)
class Backfill:
    """Backfill settings. Message ``i`` (from 0) is timestamped ``start + i * step`` epoch seconds.

    ``live_from`` is the cutover time. The historical phase ends before timestamps reach it, but
    includes at least one message. Later messages are live, and the ``k``-th (from 1) is timestamped
    ``live_from + k * step``. If ``start`` is None, all messages are live. Otherwise, setting
    ``max_messages`` stops the backfill without switching to live.
    """

    topic: str = TRADES_TOPIC
    start: float | None = 1335852060
    step: float = 1
    max_messages: int | None = None
    live_from: float | None = None

    def history_length(self) -> int | None:
        """Return the number of historical messages, or None if all messages are historical."""
        if self.start is None:
            return 0
        if self.live_from is None or self.max_messages is not None:
            return None
        return max(1, math.ceil((self.live_from - self.start) / self.step))


def wrap_envelopes(
    payloads: DataFrame, topic: str = TRADES_TOPIC, clock: float | None = None
) -> DataFrame:
    """Wrap ``trade_msg`` and ``msg_timestamp`` as keyless JSON records for a topic.

    Null or non-finite timestamps are replaced by ``clock``, which defaults to the current time.
    """
    now = (
        F.unix_micros(F.current_timestamp()) / MICROS_PER_SECOND
        if clock is None
        else F.lit(clock)
    )
    input_timestamp = F.col("msg_timestamp")
    timestamp = F.when(
        F.abs(input_timestamp) < float("inf"), input_timestamp
    ).otherwise(now)
    envelope = F.struct(
        F.col("trade_msg").alias(PAYLOAD_KEY), timestamp.alias(TIME_KEY)
    )
    return payloads.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("record_key"),
        F.to_json(envelope, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("record_value"),
    )


def broadcast_templates_if_small(templates: DataFrame) -> DataFrame:
    """Mark templates for broadcast if small, to avoid skew from the low-cardinality join key."""
    return broadcast_if_small(templates, row_bytes=F.octet_length("template_text") + 32)


def get_valid_requests(requests: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the requests that have a trade number and a known template."""
    with_number = requests.dropna(subset="trade_number")
    return with_number.join(templates, "template_id", "left_semi").select(
        *requests.columns
    )


def get_invalid_requests(requests: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the requests lacking a trade number or known template, with a rejection ``reason``."""
    known_templates = templates.select("template_id", F.lit(True).alias("is_known"))
    reason = (
        F.when(F.col("trade_number").isNull(), "no_trade_number")
        .when(F.col("template_id").isNull(), "no_template")
        .when(F.col("is_known").isNull(), "unknown_template")
    )
    joined = requests.join(known_templates, "template_id", "left")
    return joined.select(*requests.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def assign_request_timestamps(requests: DataFrame, config: Backfill) -> DataFrame:
    """Add ``msg_timestamp`` and ``is_live`` from the backfill config, in ``request_id`` order."""
    # Small requests expand into large documents, so use every core regardless of input size.
    num_partitions = requests.sparkSession.sparkContext.defaultParallelism
    df = with_row_number(
        requests, ["request_id"], "message_no", start=0, slices=num_partitions
    )
    if config.max_messages is not None:
        df = df.where(F.col("message_no") < config.max_messages)
    message_no = F.col("message_no")
    history_length = config.history_length()
    timestamp = message_no * config.step + (config.start or 0)
    is_live = F.lit(False)
    if history_length is not None:
        is_live = message_no >= history_length
        steps = message_no - history_length + 1
        timestamp = F.when(is_live, steps * config.step + config.live_from).otherwise(
            timestamp
        )
    return df.withColumns({"msg_timestamp": timestamp, "is_live": is_live}).drop(
        "message_no"
    )


def render_requests(
    requests: DataFrame, templates: DataFrame, token: str = TRADE_NUMBER_TOKEN
) -> DataFrame:
    """Render each request's template as ``trade_msg``, replacing ``token`` with its trade number."""
    document = F.replace("template_text", F.lit(token), "trade_number").alias(
        "trade_msg"
    )
    return requests.join(templates, "template_id").select(*requests.columns, document)


def build_backfill_envelopes(
    requests: DataFrame, templates: DataFrame, config: Backfill
) -> DataFrame:
    """Build records to publish for valid requests, rendering documents after the last shuffle."""
    timestamped = assign_request_timestamps(
        get_valid_requests(requests, templates), config
    )
    return wrap_envelopes(render_requests(timestamped, templates), config.topic)
