-- Pair each stored run with its stored activities; a run without any appears once.
SELECT run_id, run.status AS run_status, activity_run_id, activity.status AS activity_status
FROM stored_workflow_runs AS run
LEFT JOIN stored_activity_runs AS activity ON pipeline_run_id = run_id
