-- List the stored runs without any stored activity.
SELECT run_id, etl_update_ts
FROM stored_workflow_runs
WHERE run_id NOT IN (SELECT pipeline_run_id FROM stored_activity_runs)
