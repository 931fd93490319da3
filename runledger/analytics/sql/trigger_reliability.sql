-- Count each trigger's firings and failures, and flag started ones that were silent a week.
SELECT factory_name, trigger_name, kind, runtime_state, count(trigger_run_id) AS firings,
       count(*) FILTER (status = 'Failed') AS failed, max(fired_at) AS last_fired,
       runtime_state IS NOT DISTINCT FROM 'Started'
           AND coalesce(last_fired < TIMESTAMP '2024-03-24', true) AS silent
FROM (
    SELECT factory_name, name AS trigger_name,
           if(json_type(properties, '$.kind') = 'VARCHAR', properties ->> '$.kind', NULL) AS kind,
           if(json_type(properties, '$.runtime_state') = 'VARCHAR',
              properties ->> '$.runtime_state', NULL) AS runtime_state
    FROM definitions
    WHERE api_name = 'GetTriggers'
)
LEFT JOIN firings USING (factory_name, trigger_name)
GROUP BY factory_name, trigger_name, kind, runtime_state
