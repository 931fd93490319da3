-- Write down what merges overwrite: each activity run's statuses, and when each one held.
SELECT pipeline_run_id, activity_run_id, (row_number() OVER versions)::INT AS version_no, status,
       last_updated AS valid_from, lead(last_updated) OVER versions AS valid_to
FROM (
    SELECT * FROM activity_run_feed
    WHERE pipeline_run_id IS NOT NULL AND activity_run_id IS NOT NULL
    QUALIFY lag([status]) OVER (
        PARTITION BY pipeline_run_id, activity_run_id ORDER BY last_updated, record_id
    ) IS DISTINCT FROM [status]
)
WINDOW versions AS (PARTITION BY pipeline_run_id, activity_run_id ORDER BY last_updated, record_id)
