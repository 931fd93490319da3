-- Detect likely outages of linked services from failures that come close together.
WITH spaced AS (
    SELECT *, last_updated - lag(last_updated) OVER (
        PARTITION BY factory_name, linked_service_name ORDER BY last_updated
    ) AS pause
    FROM (
        SELECT DISTINCT factory_name, linked_service_name,
                        pipeline_run_id, activity_run_id, last_updated
        FROM activity_run_feed
        WHERE status = 'Failed' AND linked_service_name <> ''
          AND pipeline_run_id IS NOT NULL AND activity_run_id IS NOT NULL
    )
)
SELECT factory_name, linked_service_name, min(last_updated) AS burst_start,
       max(last_updated) AS burst_end, count(*) AS failures, count(DISTINCT pipeline_run_id) AS runs
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (
        PARTITION BY factory_name, linked_service_name ORDER BY last_updated
    ) AS burst
    FROM spaced
)
GROUP BY factory_name, linked_service_name, burst
HAVING failures >= 3
