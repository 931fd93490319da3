-- Keep hourly counts of finished and failed activities, unaffected by repeated records.
SELECT factory_name, date_trunc('hour', last_updated) AS hour_start, count(*) AS finished,
       count(*) FILTER (status = 'Failed') AS failed, failed / finished AS failure_rate
FROM (
    SELECT DISTINCT factory_name, pipeline_run_id, activity_run_id, status, last_updated
    FROM activity_run_feed
    WHERE pipeline_run_id IS NOT NULL AND activity_run_id IS NOT NULL
      AND status IN ('Succeeded', 'Failed')
)
GROUP BY factory_name, hour_start
