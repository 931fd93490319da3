-- List the runs known only by their activities, so that they can be fetched again.
SELECT pipeline_run_id, min(factory_name) AS factory_name,
       count(DISTINCT activity_run_id) AS activities,
       min(last_updated) AS first_updated, max(last_updated) AS last_updated
FROM activity_run_feed
WHERE pipeline_run_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM workflow_run_feed WHERE run_id = pipeline_run_id)
  AND NOT EXISTS (SELECT 1 FROM stored_workflow_runs WHERE run_id = pipeline_run_id)
GROUP BY pipeline_run_id
