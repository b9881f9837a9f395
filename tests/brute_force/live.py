from collections import defaultdict
from datetime import timedelta

from tests.brute_force import register_expected
from tests.brute_force.data import (
    MILLISECOND,
    by,
    byte_length,
    group,
    drop_nulls,
    is_report,
    notional_sum,
)


@register_expected(
    "window_start timestamp, row_count bigint, payload_bytes bigint, max_bytes int"
)
def stream_minute_counts(tables):
    rows_by_minute = group(
        tables.raw, lambda row: row.sent and row.sent.replace(second=0)
    )
    for window_start, rows in rows_by_minute.items():
        sizes = [byte_length(row.trade_msg) for row in rows]
        yield window_start, len(rows), sum(sizes), max(sizes)


@register_expected(
    "window_start timestamp, row_count bigint, bad_count bigint, bad_share double, alert boolean"
)
def stream_reject_rate(tables):
    windows = defaultdict(list)
    for row in drop_nulls(tables.raw, "create_time"):
        event_time = row.create_time
        latest_start = event_time.replace(
            minute=event_time.minute // 15 * 15, second=0, microsecond=0
        )
        for offset_minutes in (0, 15, 30, 45):
            windows[latest_start - timedelta(minutes=offset_minutes)].append(
                not is_report(row.root)
            )
    for window_start, reject_flags in windows.items():
        total = len(reject_flags)
        rejected = sum(reject_flags)
        yield window_start, total, rejected, rejected / total, rejected >= 2 and 20 * rejected > total


@register_expected(
    "row_id bigint, trade_id string, party1 string, party1_known boolean, party1_name string,"
    " party1_parent string, broker string, broker_name string"
)
def stream_party_enrich(tables):
    for report in tables.reports:
        party = tables.directory.get(report.party1)
        broker = tables.directory.get(report.broker)
        party_fields = (
            bool(party),
            party and party.party_name,
            party and party.parent_code,
        )
        broker_fields = report.broker, broker and broker.party_name
        yield report.row_id, report.trade_id, report.party1, *party_fields, *broker_fields


@register_expected(
    "row_id bigint, trade_id string, decision_row_id bigint, clearing_status string, wait_ms bigint"
)
def stream_clearing_match(tables):
    for reports in group(
        drop_nulls(tables.reports, "trade_id created_at"), by("trade_id")
    ).values():
        events = group(
            sorted(reports, key=by("created_at row_id")), lambda row: row.event_name
        )
        for booking in events["Booked"]:
            matches = [
                (decision.row_id, decision.clearing_status, wait // MILLISECOND)
                for decision in events["Decided"]
                if 0
                <= (wait := decision.created_at - booking.created_at).total_seconds()
                <= 3600
            ]
            yield booking.row_id, booking.trade_id, *(
                matches[0] if matches else [None] * 3
            )


@register_expected(
    "party1 string, session_start timestamp, session_end timestamp,"
    " report_count bigint, booked_count bigint"
)
def stream_portfolio_sessions(tables):
    for key, reports in group(
        drop_nulls(tables.reports, "party1 created_at"), by("party1")
    ).items():
        sessions = []
        for report in sorted(reports, key=by("created_at")):
            gap = (
                report.created_at - sessions[-1][-1].created_at
                if sessions
                else timedelta.max
            )
            if gap > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(report)
        for session in sessions:
            booked_count = sum(report.event_name == "Booked" for report in session)
            yield *key, session[0].created_at, session[-1].created_at, len(
                session
            ), booked_count


@register_expected(
    "party1 string, currency string, open_trades bigint, open_notional decimal(38,2)"
)
def stream_open_notional(tables):
    for key, trades in group(tables.open_trades, by("party1 currency")).items():
        yield *key, len(trades), notional_sum(trades)
