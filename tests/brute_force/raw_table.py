import math
from itertools import pairwise

from tests.brute_force import register_expected
from tests.brute_force.data import by, byte_length, group, drop_nulls, get_fields
from tests.brute_force.ingest import PAYLOAD_SCHEMA, POSITION_SCHEMA, PROVENANCE_SCHEMA

CONTENT_COLUMNS = (
    "topic partition_id record_offset record_key create_time trade_msg msg_timestamp"
)


@register_expected(
    f"row_id bigint, topic string, {PROVENANCE_SCHEMA}, {PAYLOAD_SCHEMA}"
)
def table_scan(tables):
    return map(by(f"row_id {CONTENT_COLUMNS}"), tables.raw)


@register_expected(
    f"row_id bigint, recency int, {POSITION_SCHEMA}, msg_timestamp double, trade_msg string"
)
def latest_messages(tables):
    def timestamp_desc_key(row):
        if row.msg_timestamp is None:
            return 2, 0, row.row_id
        if math.isnan(row.msg_timestamp):
            return 0, 0, row.row_id
        return 1, -row.msg_timestamp, row.row_id

    for recency, row in enumerate(
        sorted(tables.raw, key=timestamp_desc_key)[:100], start=1
    ):
        yield row.row_id, recency, *get_fields(
            row, "partition_id record_offset msg_timestamp trade_msg"
        )


@register_expected(
    "topic string, partition_id int, gap_start bigint, gap_end bigint, missing_count bigint"
)
def offset_gaps(tables):
    rows_with_offsets = drop_nulls(tables.raw, "topic partition_id record_offset")
    for key, rows in group(rows_with_offsets, by("topic partition_id")).items():
        for prev_offset, next_offset in pairwise(
            sorted(row.record_offset for row in rows)
        ):
            if next_offset > prev_offset + 1:
                yield *key, prev_offset + 1, next_offset - 1, next_offset - prev_offset - 1


@register_expected(
    f"row_id bigint, {POSITION_SCHEMA}, sent_time timestamp, high_mark timestamp, seconds_behind bigint"
)
def late_arrivals(tables):
    timestamped_rows = drop_nulls(tables.raw, "topic partition_id record_offset sent")
    for rows in group(timestamped_rows, by("topic partition_id")).values():
        for row in rows:
            preceding_times = [
                other.sent for other in rows if other.record_offset < row.record_offset
            ]
            high_water_mark = max(preceding_times, default=row.sent)
            if (lag_seconds := int((high_water_mark - row.sent).total_seconds())) > 60:
                yield *get_fields(
                    row, "row_id partition_id record_offset sent"
                ), high_water_mark, lag_seconds


@register_expected(
    "sent_day date, rows_kept bigint, rows_dropped bigint,"
    " first_row_id bigint, payload_bytes bigint"
)
def raw_compaction(tables):
    for day, rows in group(
        tables.raw, lambda row: row.sent and row.sent.date()
    ).items():
        deduped = [
            copies[0]
            for copies in group(
                rows, lambda row: repr(get_fields(row, CONTENT_COLUMNS))
            ).values()
        ]
        payload_bytes = sum(byte_length(row.trade_msg) for row in deduped)
        yield day, len(deduped), len(rows) - len(deduped), min(
            row.row_id for row in rows
        ), payload_bytes
