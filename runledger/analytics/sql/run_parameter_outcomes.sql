-- Show which parameter values go with failed or slow runs.
SELECT factory_name, parameter, value ->> '$' AS parameter_value, count(*) AS runs,
       count(*) FILTER (status = 'Failed') AS failed,
       avg((status = 'Failed')::INT) AS failure_rate,
       avg(duration_in_ms) FILTER (status = 'Succeeded' AND duration_in_ms >= 0) AS mean_ms
FROM (
    SELECT *, unnest(json_keys(given)) AS parameter, unnest(given -> '$.*') AS value
    FROM (SELECT *, try_cast(parameters AS JSON) AS given FROM runs)
    WHERE status IN ('Succeeded', 'Failed') AND json_type(given) = 'OBJECT'
)
GROUP BY ALL
