SELECT feed, task_name,
       date_trunc('hour', make_timestamp(epoch_us(scheduled_time))) AS hour_start,
       count(*) AS run_count,
       count(*) FILTER (is_success) AS succeeded,
       count(*) FILTER (run_state = 'FAILED') AS failed,
       count(*) FILTER (run_state = 'SKIPPED') AS skipped,
       coalesce(sum(input_rows) FILTER (is_success), 0)::BIGINT AS rows_in,
       quantile_disc(duration_ms, 0.5) FILTER (is_success) AS median_ms,
       count(*) FILTER (is_success AND duration_ms > 60000) AS overruns
FROM (SELECT DISTINCT *, run_state = 'SUCCEEDED' AS is_success FROM task_runs)
GROUP BY ALL
