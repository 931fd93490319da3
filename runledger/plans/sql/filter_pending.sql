-- Show what keeps each run in the queue: its open activities, or that it has none at all.
SELECT run_id, run.status AS run_status, activity_run_id, activity.status AS activity_status
FROM stored_workflow_runs AS run
LEFT JOIN stored_activity_runs AS activity ON pipeline_run_id = run_id
WHERE activity_run_id IS NULL OR activity_status = 'InProgress'
