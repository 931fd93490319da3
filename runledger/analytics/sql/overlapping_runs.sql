-- Find the runs that began while an earlier run of the same workflow was still going.
WITH timed AS (
    SELECT * FROM runs
    WHERE started_at IS NOT NULL
      AND (ended_at IS NOT NULL OR run_end IS NULL AND status = 'InProgress')
)
SELECT this.run_id, factory_name, pipeline_name, this.started_at, count(*) AS still_running,
       first(earlier.run_id ORDER BY earlier.started_at, earlier.run_id) AS oldest_run_id
FROM timed AS this JOIN timed AS earlier USING (factory_name, pipeline_name)
WHERE (earlier.started_at, earlier.run_id) < (this.started_at, this.run_id)
  AND (earlier.ended_at IS NULL OR earlier.ended_at > this.started_at)
GROUP BY ALL
