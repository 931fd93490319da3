-- List the activity records that the next sync takes: inside its window, of a queued run.
SELECT record_id, pipeline_run_id, activity_run_id, status, last_updated
FROM activity_run_feed
JOIN activity_window ON last_updated BETWEEN window_start AND window_end
WHERE pipeline_run_id IN (SELECT run_id FROM queue)
