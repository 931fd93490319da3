-- Flag the linked services that keep a secret in their definition, and show what uses them.
SELECT factory_name, name AS linked_service_name,
       if(json_type(properties, '$.type') = 'VARCHAR',
          properties ->> '$.type', NULL) AS service_type,
       if(json_type(properties, '$.typeProperties.credential.type') = 'VARCHAR',
          properties ->> '$.typeProperties.credential.type', NULL) AS credential_type,
       coalesce(credential_type IN ('SecureString', 'PlainText'), false) AS inline_secret,
       (
           SELECT count(*) FROM definitions AS dataset
           WHERE dataset.api_name = 'GetDatasets' AND dataset.factory_name = service.factory_name
             AND (dataset.properties -> '$.linkedServiceName.referenceName') = to_json(service.name)
       ) AS datasets,
       coalesce(usage.runs, 0) AS runs, last_used
FROM definitions AS service
LEFT JOIN (
    SELECT factory_name, linked_service_name AS name, count(DISTINCT pipeline_run_id) AS runs,
           max(last_updated) AS last_used
    FROM activity_run_feed
    GROUP BY ALL
) AS usage USING (factory_name, name)
WHERE api_name = 'GetLinkedServices'
