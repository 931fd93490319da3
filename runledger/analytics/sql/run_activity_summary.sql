-- Summarise the activities of every workflow run, and name the first that failed.
SELECT run_id, runs.factory_name, runs.pipeline_name, runs.status,
       count(activity_run_id) AS activities,
       count(*) FILTER (a.status = 'Succeeded') AS succeeded,
       count(*) FILTER (a.status = 'Failed') AS failed,
       count(*) FILTER (a.status = 'InProgress') AS in_progress,
       sum(greatest(a.duration_in_ms, 0))::BIGINT AS activity_ms,
       first(activity_name ORDER BY a.last_updated, activity_run_id)
           FILTER (a.status = 'Failed') AS first_failed_activity
FROM runs LEFT JOIN activities AS a ON pipeline_run_id = run_id
GROUP BY ALL
