-- List the open runs that have given no sign of life for more than a day.
SELECT run_id, runs.factory_name, runs.pipeline_name, runs.status,
       max(greatest(runs.last_updated, a.last_updated)) AS last_sign,
       (epoch_us(TIMESTAMP '2024-03-31') - epoch_us(last_sign)) // 3600000000 AS silent_hours,
       count(*) FILTER (a.status IN ('Queued', 'InProgress')) AS open_activities
FROM runs LEFT JOIN activities AS a ON pipeline_run_id = run_id
WHERE runs.status IN ('Queued', 'InProgress')
GROUP BY run_id, runs.factory_name, runs.pipeline_name, runs.status
HAVING last_sign < TIMESTAMP '2024-03-30'
