import math

from tests.brute_force import register_expected
from tests.brute_force.data import (
    as_text,
    by,
    byte_length,
    group,
    drop_nulls,
    is_number,
    sent_time,
)

POSITION_SCHEMA = "partition_id int, record_offset bigint"
PROVENANCE_SCHEMA = f"{POSITION_SCHEMA}, record_key string, create_time timestamp"
PAYLOAD_SCHEMA = "trade_msg string, msg_timestamp double"
REQUEST_SCHEMA = "request_id bigint, template_id bigint, trade_number string"
JSON_TYPE_NAMES = {
    int: "integer",
    float: "double",
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
}


@register_expected(f"{PROVENANCE_SCHEMA}, {PAYLOAD_SCHEMA}")
def topic_ingest(tables):
    select_columns = by(
        "partition_id record_offset key create_time trade_msg msg_timestamp"
    )
    return map(select_columns, tables.landed)


FLUSH_SCHEMA = (
    "partition_id int, batch_no int, first_offset bigint, last_offset bigint,"
    " record_count bigint, batch_bytes bigint, closed_by string"
)


def flushes(deliveries, max_records=10_000, max_seconds=10, max_bytes=20_000_000):
    """Simulate buffering each partition's records in offset order and yield one row per flush."""

    def iter_batches(records):
        batch, batch_bytes = [], 0
        for record in records:
            if (
                batch
                and (record.create_time - batch[0].create_time).total_seconds()
                >= max_seconds
            ):
                yield batch, batch_bytes, "time"
                batch, batch_bytes = [], 0
            batch.append(record)
            batch_bytes += len(record.record_value or b"")
            if len(batch) == max_records or batch_bytes >= max_bytes:
                yield batch, batch_bytes, (
                    "count" if len(batch) == max_records else "bytes"
                )
                batch, batch_bytes = [], 0
        if batch:
            yield batch, batch_bytes, "drained"

    get_position = by("partition_id record_offset")
    deduplicated = {
        get_position(record): record
        for record in deliveries
        if record.topic == "trades_stream"
    }
    for key, records in group(
        sorted(deduplicated.values(), key=get_position), by("partition_id")
    ).items():
        for batch_no, (batch, batch_bytes, flush_reason) in enumerate(
            iter_batches(records), start=1
        ):
            yield *key, batch_no, batch[0].record_offset, batch[-1].record_offset, len(
                batch
            ), batch_bytes, flush_reason


@register_expected(FLUSH_SCHEMA)
def batched_ingest(tables):
    return flushes(tables.deliveries)


@register_expected(FLUSH_SCHEMA)
def burst_ingest(tables):
    return flushes(tables.rows("burst_records"))


@register_expected(
    f"{POSITION_SCHEMA}, envelope_key string, number_value double, text_value string"
)
def ingest_schema_evolution(tables):
    for record in tables.landed:
        for key, value in record.envelope.items():
            if key not in ("trade_msg", "timestamp") and value is not None:
                typed_values = (
                    (float(value), None) if is_number(value) else (None, as_text(value))
                )
                yield record.partition_id, record.record_offset, key, *typed_values


@register_expected(
    "target_table string, partition_id int, record_count bigint,"
    " first_offset bigint, last_offset bigint, payload_bytes bigint"
)
def topic_route(tables):
    table_by_topic = {
        "trades_stream": "trades_stream",
        "trades_replay": "trades_history",
    }
    decoded_records = drop_nulls(tables.all_records, "envelope")
    for (topic, partition), records in group(
        decoded_records, by("topic partition_id")
    ).items():
        if topic in table_by_topic:
            offsets = [record.record_offset for record in records]
            payload_bytes = sum(byte_length(record.trade_msg) for record in records)
            yield table_by_topic[topic], partition, len(records), min(offsets), max(
                offsets
            ), payload_bytes


@register_expected(
    "phase string, sent_day date, record_count bigint, first_sent timestamp, last_sent timestamp"
)
def backfill_then_live(tables):
    def get_phase_and_day(record):
        is_history = (
            record.msg_timestamp is not None and record.msg_timestamp < 1735689600
        )
        sent_at = sent_time(record.msg_timestamp)
        return "history" if is_history else "live", sent_at and sent_at.date()

    for (phase, day), records in group(tables.landed, get_phase_and_day).items():
        sent_times = [sent_time(record.msg_timestamp) for record in records]
        yield phase, day, len(records), day and min(sent_times), day and max(sent_times)


@register_expected(
    "partition_id int, already_landed bigint, appended bigint, quarantined bigint,"
    " raw_rows bigint, next_offset bigint"
)
def ingest_catch_up(tables):
    existing_rows = group(tables.raw, by("topic partition_id"))
    for key, records in group(tables.records, by("topic partition_id")).items():
        existing_offsets = {row.record_offset for row in existing_rows[key]}
        new_records = [
            record for record in records if record.record_offset not in existing_offsets
        ]
        appended = len(drop_nulls(new_records, "envelope"))
        counts = (
            len(records) - len(new_records),
            appended,
            len(new_records) - appended,
            len(existing_rows[key]) + appended,
        )
        yield key[1], *counts, max(record.record_offset for record in records) + 1


@register_expected(f"topic string, {PROVENANCE_SCHEMA}, {PAYLOAD_SCHEMA}")
def envelope_decode(tables):
    select_columns = by(
        "topic partition_id record_offset key create_time trade_msg msg_timestamp"
    )
    return map(select_columns, drop_nulls(tables.deliveries, "envelope"))


@register_expected(f"topic string, {PROVENANCE_SCHEMA}")
def record_metadata(tables):
    return map(
        by("topic partition_id record_offset key create_time"), tables.all_records
    )


@register_expected(
    "topic string, envelope_key string, column_type string,"
    " present bigint, filled bigint, first_seen timestamp"
)
def envelope_schematize(tables):
    entries = [
        (record, key) for record in tables.all_records for key in record.envelope or ()
    ]
    for (topic, key), occurrences in group(
        entries, lambda entry: (entry[0].topic, entry[1])
    ).items():
        values = [
            record.envelope[key]
            for record, _ in occurrences
            if record.envelope[key] is not None
        ]
        types = sorted({JSON_TYPE_NAMES[type(value)] for value in values}) or [
            "unknown"
        ]
        column_type = (
            types[0] if len(types) == 1 or types == ["double", "integer"] else "mixed"
        )
        first_seen = min(record.create_time for record, _ in occurrences)
        yield topic, key, column_type, len(occurrences), len(values), first_seen


def _content_error(record):
    if record.trade_msg is None:
        return (
            "no_payload" if record.envelope.get("trade_msg") is None else "payload_type"
        )
    if record.msg_timestamp is None:
        return "no_time" if record.envelope.get("timestamp") is None else "time_type"
    return None


@register_expected(f"{POSITION_SCHEMA}, reason string, lands boolean, value_bytes int")
def envelope_quarantine(tables):
    for record in tables.records:
        if reason := record.fault or _content_error(record):
            value_bytes = (
                None if record.record_value is None else len(record.record_value)
            )
            yield record.partition_id, record.record_offset, reason, not record.fault, value_bytes


@register_expected(f"topic string, record_key string, {PAYLOAD_SCHEMA}")
def envelope_publish(tables):
    for row in tables.raw:
        has_timestamp = row.msg_timestamp is not None and math.isfinite(
            row.msg_timestamp
        )
        yield "trades_stream", None, row.trade_msg, (
            row.msg_timestamp if has_timestamp else 1743638400.0
        )


def _sent_requests(tables):
    templates = dict(
        map(by("template_id template_text"), tables.rows("message_templates"))
    )
    requests = drop_nulls(
        sorted(tables.rows("send_requests"), key=by("request_id")), "trade_number"
    )
    valid_requests = [
        request for request in requests if request.template_id in templates
    ]
    for timestamp, request in enumerate(valid_requests, start=1335852060):
        request.time, request.topic = timestamp, "trades_stream"
        request.text = templates[request.template_id].replace(
            "12345678", request.trade_number
        )
    return valid_requests


@register_expected("msg_timestamp bigint, topic string, trade_msg string")
def backfill_publish(tables):
    return map(by("time topic text"), _sent_requests(tables))


@register_expected("msg_timestamp bigint, phase string, trade_msg string")
def backfill_to_clock(tables):
    requests = _sent_requests(tables)
    backfill_ts = 1335852060
    current_ts = 1335852060 + 3 * len(requests)
    is_live = False
    for request in requests:
        current_ts += 5 * is_live
        yield (
            (current_ts, "live", request.text)
            if is_live
            else (backfill_ts, "history", request.text)
        )
        backfill_ts += 5
        is_live = is_live or backfill_ts >= current_ts


@register_expected(f"{REQUEST_SCHEMA}, trade_msg string")
def template_render(tables):
    return map(by("request_id template_id trade_number text"), _sent_requests(tables))


@register_expected(f"{REQUEST_SCHEMA}, msg_timestamp bigint")
def backfill_timestamps(tables):
    return map(by("request_id template_id trade_number time"), _sent_requests(tables))
