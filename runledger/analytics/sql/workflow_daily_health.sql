-- Count each workflow's runs per day, with the day's and the trailing week's success rate.
SELECT *, succeeded / nullif(succeeded + failed, 0) AS success_rate,
       sum(succeeded) OVER week / nullif(sum(succeeded + failed) OVER week, 0) AS success_rate_7d
FROM (
    SELECT factory_name, pipeline_name, coalesce(started_at, last_updated)::DATE AS run_date,
           count(*) AS runs,
           count(*) FILTER (status = 'Succeeded') AS succeeded,
           count(*) FILTER (status = 'Failed') AS failed,
           count(*) FILTER (status = 'Cancelled') AS cancelled
    FROM runs
    GROUP BY ALL
)
WINDOW week AS (
    PARTITION BY factory_name, pipeline_name ORDER BY run_date RANGE INTERVAL 6 DAY PRECEDING
)
