-- Tell when each stored run table was last loaded.
SELECT table_name, coalesce(mark, TIMESTAMP '2024-03-31') AS high_water_mark
FROM (
    SELECT 'activity_runs' AS table_name, max(etl_update_ts) AS mark FROM stored_activity_runs
    UNION ALL SELECT 'workflow_runs', max(etl_update_ts) FROM stored_workflow_runs
    UNION ALL SELECT 'trigger_runs', max(etl_update_ts) FROM stored_trigger_runs
)
