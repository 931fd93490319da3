-- Keep the queue of runs that still need activity loads, without rescanning history.
SELECT run_id, if(count(activity_run_id) = 0, 'never_loaded', 'in_progress') AS reason,
       runs.last_updated, count(activity_run_id) AS activities,
       count(*) FILTER (a.status = 'InProgress') AS open_activities
FROM runs LEFT JOIN activities AS a ON pipeline_run_id = run_id
GROUP BY ALL
HAVING count(activity_run_id) = 0 OR open_activities > 0
