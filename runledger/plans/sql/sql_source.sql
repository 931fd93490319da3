-- Ask in SQL how the statuses of stored runs pair with those of their activities.
SELECT run.status AS run_status, activity.status AS activity_status,
       count(DISTINCT run_id) AS runs, count(pipeline_run_id) AS activities
FROM stored_workflow_runs AS run
LEFT JOIN stored_activity_runs AS activity ON pipeline_run_id = run_id
GROUP BY ALL
