import statistics
from datetime import timedelta

from tests.brute_force import register_expected
from tests.brute_force.data import MILLISECOND, by, group, drop_nulls, get_fields
from tests.support import Approx

OUTCOME_SCHEMA = (
    "run_state string, input_rows bigint, duration_ms bigint, error_text string"
)


def _filter_by_state(runs, *states):
    return [run for run in runs if run.run_state in states]


def _last_hour_parse_runs(tables):
    latest_time = max((run.scheduled_time for run in tables.runs), default=None)
    parse_runs = [run for run in tables.runs if run.task_name == "parse_messages"]
    return [
        run
        for run in parse_runs
        if latest_time - run.scheduled_time <= timedelta(hours=1)
    ]


@register_expected(
    f"run_id bigint, feed string, task_name string, scheduled_time timestamp, {OUTCOME_SCHEMA}"
)
def last_hour_of_runs(tables):
    return (tuple(vars(run).values()) for run in _last_hour_parse_runs(tables))


@register_expected(
    f"run_id bigint, feed string, recency int, scheduled_time timestamp, {OUTCOME_SCHEMA}"
)
def run_history(tables):
    get_output_fields = by("scheduled_time run_state input_rows duration_ms error_text")
    for runs in group(_last_hour_parse_runs(tables), by("feed")).values():
        latest_runs = sorted(runs, key=by("scheduled_time run_id"), reverse=True)[:10]
        for recency, run in enumerate(latest_runs, start=1):
            yield run.run_id, run.feed, recency, *get_output_fields(run)


@register_expected(
    "feed string, task_name string, hour_start timestamp, run_count bigint, succeeded bigint,"
    " failed bigint, skipped bigint, rows_in bigint, median_ms bigint, overruns bigint"
)
def run_health(tables):
    def hourly_group_key(run):
        hour_start = run.scheduled_time.replace(minute=0, second=0, microsecond=0)
        return run.feed, run.task_name, hour_start

    for key, runs in group(tables.runs, hourly_group_key).items():
        successful_runs = _filter_by_state(runs, "SUCCEEDED")
        durations = [
            run.duration_ms for run in drop_nulls(successful_runs, "duration_ms")
        ]
        yield (
            *key,
            len(runs),
            *[
                len(_filter_by_state(runs, state))
                for state in ("SUCCEEDED", "FAILED", "SKIPPED")
            ],
            sum(run.input_rows or 0 for run in successful_runs),
            statistics.median_low(durations) if durations else None,
            sum(duration > 60000 for duration in durations),
        )


@register_expected(
    "first_run_id bigint, feed string, task_name string, first_failed timestamp,"
    " last_failed timestamp, failures bigint, recovered_at timestamp, first_error string"
)
def run_failure_streaks(tables):
    for runs in group(
        _filter_by_state(tables.runs, "SUCCEEDED", "FAILED"), by("feed task_name")
    ).values():
        streak = []
        for run in [*sorted(runs, key=by("scheduled_time run_id")), None]:
            if run and run.run_state == "FAILED":
                streak.append(run)
            elif streak:
                start_fields = get_fields(
                    streak[0], "run_id feed task_name scheduled_time"
                )
                end_fields = (
                    streak[-1].scheduled_time,
                    len(streak),
                    run and run.scheduled_time,
                )
                yield *start_fields, *end_fields, streak[0].error_text
                streak = []


@register_expected(
    "run_id bigint, feed string, refresh_run_id bigint, lag_ms bigint, over_target boolean"
)
def derived_lag(tables):
    def get_end_time(run):
        return run.scheduled_time + run.duration_ms * MILLISECOND

    timed_runs = drop_nulls(_filter_by_state(tables.runs, "SUCCEEDED"), "duration_ms")
    valid_runs = [run for run in timed_runs if 0 <= run.duration_ms <= 86400000]
    runs_by_task = group(
        sorted(valid_runs, key=by("scheduled_time run_id")), by("feed task_name")
    )
    for run in (run for run in valid_runs if run.task_name == "parse_messages"):
        refreshes = runs_by_task[run.feed, "refresh_derived"]
        refresh = next(
            (r for r in refreshes if r.scheduled_time >= get_end_time(run)), None
        )
        lag_ms = refresh and (get_end_time(refresh) - get_end_time(run)) // MILLISECOND
        yield run.run_id, run.feed, refresh and refresh.run_id, lag_ms, refresh and lag_ms > 60000


@register_expected(
    "feed string, task_name string, run_count bigint,"
    " base_ms double, ms_per_row double, rows_per_minute double"
)
def run_duration_model(tables):
    runs_with_metrics = drop_nulls(
        _filter_by_state(tables.runs, "SUCCEEDED"), "input_rows duration_ms"
    )
    for key, runs in group(runs_with_metrics, by("feed task_name")).items():
        row_counts, durations = zip(*map(by("input_rows duration_ms"), runs))
        if len(runs) >= 10 and len(set(row_counts)) >= 2:
            slope, intercept = statistics.linear_regression(row_counts, durations)
            rows_per_minute = (
                Approx((60000 - intercept) / slope) if slope > 0.000001 else None
            )
            yield *key, len(runs), Approx(intercept), Approx(slope), rows_per_minute
