-- List the activity records inside the next sync's window.
SELECT record_id, pipeline_run_id, activity_run_id, status, last_updated
FROM activity_run_feed
JOIN activity_window ON last_updated BETWEEN window_start AND window_end
