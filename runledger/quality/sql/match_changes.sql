-- Dry-run a merge of the whole activity feed: what is inserted, updated, kept and changed.
SELECT pipeline_run_id, activity_run_id,
       CASE WHEN etl_insert_ts IS NULL THEN 'insert'
            WHEN record_id IS NULL THEN 'keep' ELSE 'update' END AS action,
       stored.status AS stored_status, feed.status AS feed_status,
       action = 'insert' OR action = 'update' AND (
           stored.status IS DISTINCT FROM feed.status
           OR stored.duration_in_ms IS DISTINCT FROM feed.duration_in_ms
       ) AS changed
FROM activities AS feed
FULL JOIN stored_activity_runs AS stored USING (pipeline_run_id, activity_run_id)
