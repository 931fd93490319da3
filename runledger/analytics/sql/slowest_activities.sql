-- Rank the ten activities of each factory that take the most time in total.
SELECT factory_name,
       (row_number() OVER (
           PARTITION BY factory_name
           ORDER BY total_ms DESC, pipeline_name NULLS LAST, activity_name NULLS LAST
       ))::INT AS time_rank,
       pipeline_name, activity_name, executions, total_ms,
       total_ms / sum(total_ms) OVER (PARTITION BY factory_name) AS share
FROM (
    SELECT factory_name, pipeline_name, activity_name,
           count(*) AS executions, sum(duration_in_ms)::BIGINT AS total_ms
    FROM activities
    WHERE duration_in_ms > 0
      AND coalesce(activity_type, '') NOT IN ('ForEach', 'IfCondition', 'Until', 'ExecutePipeline')
    GROUP BY ALL
)
QUALIFY time_rank <= 10
