SELECT run_id, feed,
       row_number() OVER (PARTITION BY feed ORDER BY scheduled_time DESC, run_id DESC)::INTEGER
           AS recency,
       make_timestamp(epoch_us(scheduled_time)) AS scheduled_time,
       run_state, input_rows, duration_ms, error_text
FROM (SELECT DISTINCT * FROM task_runs)
WHERE task_name = 'parse_messages'
  AND scheduled_time >= (SELECT max(scheduled_time) - INTERVAL 1 HOUR FROM task_runs)
QUALIFY recency <= 10
