-- List the stored runs with a stored activity that is still in progress.
SELECT run_id, etl_update_ts
FROM stored_workflow_runs
WHERE run_id IN (SELECT pipeline_run_id FROM stored_activity_runs WHERE status = 'InProgress')
