-- Flag the activity runs that took far longer than that activity usually does.
SELECT pipeline_run_id, activity_run_id, duration_in_ms, median_ms,
       median(abs(duration_in_ms - median_ms))
           OVER (PARTITION BY factory_name, pipeline_name, activity_name) AS mad_ms,
       (duration_in_ms - median_ms) / nullif(mad_ms, 0) AS score
FROM (
    SELECT *, median(duration_in_ms::DOUBLE) OVER peers AS median_ms
    FROM activities
    WHERE status = 'Succeeded' AND duration_in_ms >= 0
    WINDOW peers AS (PARTITION BY factory_name, pipeline_name, activity_name)
    QUALIFY count(*) OVER peers >= 10
)
QUALIFY score > 10
