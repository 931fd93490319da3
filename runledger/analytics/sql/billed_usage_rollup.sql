-- Charge billed minutes back to factories, workflows and meters, failed ones apart.
SELECT CASE grouping(factory_name, pipeline_name, meter_type)
           WHEN 0 THEN 'meter' WHEN 1 THEN 'workflow' WHEN 3 THEN 'factory' ELSE 'total'
       END AS level,
       factory_name, pipeline_name, meter_type, count(*) AS entries, sum(billed)::BIGINT AS minutes,
       sum(if(status = 'Failed', billed, 0))::BIGINT AS failed_minutes
FROM (
    SELECT factory_name, pipeline_name, status,
           if(json_type(entry, '$.meterType') = 'VARCHAR',
              entry ->> '$.meterType', NULL) AS meter_type,
           if(json_type(entry, '$.minutes') LIKE '%BIGINT',
              entry ->> '$.minutes', NULL)::BIGINT AS billed
    FROM activities, unnest(output_json -> '$.billing[*]') AS _(entry)
)
WHERE billed IS NOT NULL
GROUP BY ROLLUP (factory_name, pipeline_name, meter_type)
HAVING count(*) > 0
