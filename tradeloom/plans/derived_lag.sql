WITH runs AS (
    SELECT DISTINCT run_id, feed, task_name, epoch_us(scheduled_time) AS started,
           epoch_us(scheduled_time) + duration_ms * 1000 AS finished
    FROM task_runs
    WHERE run_state = 'SUCCEEDED' AND duration_ms BETWEEN 0 AND 86400000
), refreshes AS (
    SELECT * FROM runs
    WHERE task_name = 'refresh_derived'
    QUALIFY run_id = min(run_id) OVER (PARTITION BY feed, started)
)
SELECT runs.run_id, runs.feed, refreshes.run_id AS refresh_run_id,
       (refreshes.finished - runs.finished) // 1000 AS lag_ms,
       lag_ms > 60000 AS over_target
FROM runs ASOF LEFT JOIN refreshes
  ON runs.feed = refreshes.feed AND runs.finished <= refreshes.started
WHERE runs.task_name = 'parse_messages'
