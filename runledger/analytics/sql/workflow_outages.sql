-- Find each workflow's streaks of failures, and how long it took to recover.
WITH finished AS (
    SELECT *, count(*) FILTER (status = 'Succeeded') OVER in_time AS successes,
           lead(started_at) OVER in_time AS next_start
    FROM runs
    WHERE status IN ('Succeeded', 'Failed') AND pipeline_name IS NOT NULL AND started_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY factory_name, pipeline_name ORDER BY started_at, run_id)
)
SELECT first(run_id ORDER BY started_at, run_id) AS first_run_id, factory_name, pipeline_name,
       min(started_at) AS failed_from, count(*) AS failures,
       last(next_start ORDER BY started_at, run_id) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(failed_from)) // 1000000 AS outage_seconds
FROM finished
WHERE status = 'Failed'
GROUP BY factory_name, pipeline_name, successes
