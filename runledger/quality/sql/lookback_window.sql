-- Show each run table's high-water mark, its next window and how much of its feed is inside.
WITH marks AS (
    SELECT table_name, coalesce(mark, TIMESTAMP '2024-03-31') AS high_water_mark,
           high_water_mark - INTERVAL 1 DAY AS window_start, TIMESTAMP '2024-03-31' AS window_end
    FROM (
        SELECT 'activity_runs' AS table_name, max(etl_update_ts) AS mark FROM stored_activity_runs
        UNION ALL SELECT 'workflow_runs', max(etl_update_ts) FROM stored_workflow_runs
        UNION ALL SELECT 'trigger_runs', max(etl_update_ts) FROM stored_trigger_runs
    )
),
records AS (
    SELECT 'activity_runs' AS table_name, last_updated FROM activity_run_feed
    UNION ALL SELECT 'workflow_runs', last_updated FROM workflow_run_feed
    UNION ALL SELECT 'trigger_runs', last_updated FROM trigger_run_feed
)
SELECT marks.*,
       count(*) FILTER (last_updated < window_start) AS rows_before,
       count(*) FILTER (last_updated BETWEEN window_start AND window_end) AS rows_inside,
       count(*) FILTER (last_updated >= window_start AND last_updated > window_end) AS rows_after
FROM marks LEFT JOIN records USING (table_name)
GROUP BY ALL
