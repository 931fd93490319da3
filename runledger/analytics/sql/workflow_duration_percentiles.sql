-- Give each workflow's exact median, 95th percentile and longest run, for service levels.
SELECT factory_name, pipeline_name, runs,
       durations[(runs + 1) // 2] AS p50_ms,
       durations[(95 * runs + 99) // 100] AS p95_ms,
       durations[runs] AS max_ms,
       printf('%02d:%02d:%02d', p95_ms // 3600000, p95_ms // 60000 % 60, p95_ms // 1000 % 60)
           AS p95_hh_mi_ss
FROM (
    SELECT factory_name, pipeline_name, count(*) AS runs,
           list_sort(list(duration_in_ms)) AS durations
    FROM runs
    WHERE status = 'Succeeded' AND duration_in_ms >= 0
    GROUP BY ALL
)
