-- Keep one of each activity record that was delivered or fetched repeatedly, and count them.
SELECT record_id, pipeline_run_id, activity_run_id, status, copies
FROM (
    SELECT * EXCLUDE (record_id, last_updated, factory_name, fetched_at),
           min(record_id) AS record_id, count(*) AS copies
    FROM activity_run_feed
    GROUP BY ALL
)
