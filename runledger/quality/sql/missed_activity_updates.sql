-- Find the activity states that the next sync won't load, and say what hides them from it.
SELECT * FROM (
    SELECT pipeline_run_id, activity_run_id,
           CASE WHEN pipeline_run_id NOT IN (SELECT run_id FROM stored_workflow_runs)
                THEN 'no_parent'
                WHEN pipeline_run_id NOT IN (SELECT run_id FROM queue) THEN 'not_queued'
                WHEN last_updated < (SELECT window_start FROM activity_window) THEN 'before_window'
           END AS reason,
           feed.status AS feed_status, stored.status AS stored_status, last_updated
    FROM activities AS feed
    LEFT JOIN stored_activity_runs AS stored USING (pipeline_run_id, activity_run_id)
    WHERE etl_insert_ts IS NULL OR stored.status IS DISTINCT FROM feed.status
)
WHERE reason IS NOT NULL
