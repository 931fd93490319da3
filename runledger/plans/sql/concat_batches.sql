-- Put the records of all three feeds into one log of status reports, repeats included.
SELECT 'activity_run_feed' AS feed, record_id, status, last_updated,
       pipeline_run_id, activity_run_id
FROM activity_run_feed
UNION ALL BY NAME
SELECT 'workflow_run_feed' AS feed, record_id, status, last_updated, run_id
FROM workflow_run_feed
UNION ALL BY NAME
SELECT 'trigger_run_feed' AS feed, record_id, status, last_updated, trigger_run_id
FROM trigger_run_feed
