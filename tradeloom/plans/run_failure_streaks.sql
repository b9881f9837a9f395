WITH decided AS (
    SELECT *, lead(started) OVER task AS next_started,
           count(*) FILTER (run_state = 'SUCCEEDED') OVER task AS successes_so_far
    FROM (SELECT DISTINCT *, make_timestamp(epoch_us(scheduled_time)) AS started FROM task_runs)
    WHERE run_state IN ('SUCCEEDED', 'FAILED')
    WINDOW task AS (PARTITION BY feed, task_name ORDER BY started, run_id)
)
SELECT first(run_id ORDER BY started, run_id) AS first_run_id,
       feed, task_name,
       min(started) AS first_failed,
       max(started) AS last_failed,
       count(*) AS failures,
       last(next_started ORDER BY started, run_id) AS recovered_at,
       first(error_text ORDER BY started, run_id) AS first_error
FROM decided
WHERE run_state = 'FAILED'
GROUP BY feed, task_name, successes_so_far
