-- Find the stretches of time that a tumbling trigger never processed, for a backfill.
WITH windows AS (
    SELECT factory_name, trigger_name, status, record_id,
           starts.instant AS began, ends.instant AS ended
    FROM firings
    JOIN instants AS starts ON starts.text = (try_cast(properties AS JSON) ->> '$.windowStart')
    JOIN instants AS ends ON ends.text = (try_cast(properties AS JSON) ->> '$.windowEnd')
    WHERE trigger_type = 'tumbling' AND trigger_name IS NOT NULL AND ended > began
),
gaps AS (
    SELECT factory_name, trigger_name,
           max(ended) OVER (
               PARTITION BY factory_name, trigger_name ORDER BY began, record_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS gap_start,
           began AS gap_end
    FROM windows
    WHERE status = 'Succeeded'
    QUALIFY gap_start < gap_end
)
SELECT gaps.*,
       count(*) FILTER (status = 'Failed' AND began >= gap_start AND began < gap_end)
           AS failed_firings
FROM gaps JOIN windows USING (factory_name, trigger_name)
GROUP BY ALL
