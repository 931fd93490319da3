-- Find the datasets that were read in the last week although nothing wrote them.
SELECT factory_name, name AS dataset_name,
       count(*) FILTER (sink = name) AS writes, count(*) FILTER (source = name) AS reads,
       max(last_updated) FILTER (sink = name) AS last_written,
       max(last_updated) FILTER (source = name) AS last_read,
       coalesce(last_written < TIMESTAMP '2024-03-24'
                AND last_read >= TIMESTAMP '2024-03-24', false) AS stale
FROM definitions LEFT JOIN flows USING (factory_name)
WHERE api_name = 'GetDatasets'
GROUP BY factory_name, name
