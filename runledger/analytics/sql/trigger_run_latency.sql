-- Trace each firing to the runs it started, with their delays and outcomes.
SELECT trigger_run_id, workflow AS pipeline_name, trigger_name, started ->> '$' AS run_id,
       runs.run_id IS NOT NULL AS run_found, runs.status AS run_status,
       floor((epoch_us(started_at) - epoch_us(fired_at)) / 1000)::BIGINT AS start_delay_ms,
       floor((epoch_us(ended_at) - epoch_us(fired_at)) / 1000)::BIGINT AS finish_delay_ms
FROM (
    SELECT *, unnest(json_keys(triggered)) AS workflow, unnest(triggered -> '$.*') AS started
    FROM (SELECT *, try_cast(triggered_pipelines AS JSON) AS triggered FROM firings)
    WHERE json_type(triggered) = 'OBJECT'
)
LEFT JOIN runs ON runs.run_id = (started ->> '$')
WHERE json_type(started) = 'VARCHAR'
