-- Find the definitions that nothing refers to, and the names that nothing defines.
WITH mentions AS (
    SELECT factory_name, 'GetPipelines' AS api_name, pipeline_name AS referrer, 'dataset' AS kind,
           unnest((activity -> '$.inputs[*].referenceName')
                  || (activity -> '$.outputs[*].referenceName')) AS mention
    FROM defined_activities
    UNION ALL
    SELECT factory_name, 'GetPipelines', pipeline_name, 'linked_service',
           activity -> '$.linkedServiceName.referenceName'
    FROM defined_activities
    UNION ALL
    SELECT factory_name, 'GetPipelines', pipeline_name, 'workflow',
           activity -> '$.typeProperties.pipeline.referenceName'
    FROM defined_activities
    UNION ALL
    SELECT factory_name, api_name, name, 'linked_service',
           properties -> '$.linkedServiceName.referenceName'
    FROM definitions WHERE api_name = 'GetDatasets'
    UNION ALL
    SELECT factory_name, api_name, name, 'workflow',
           unnest(properties -> '$.pipelines_and_params[*].pipeline')
    FROM definitions WHERE api_name = 'GetTriggers'
),
used AS (
    SELECT factory_name, kind, mention ->> '$' AS name,
           count(DISTINCT (api_name, referrer)) AS users
    FROM mentions
    WHERE json_type(mention) = 'VARCHAR'
    GROUP BY ALL
),
listed AS (
    SELECT factory_name, name, true AS is_listed,
           CASE api_name WHEN 'GetDatasets' THEN 'dataset'
                         WHEN 'GetPipelines' THEN 'workflow' ELSE 'linked_service' END AS kind
    FROM definitions
    WHERE api_name <> 'GetTriggers'
)
SELECT factory_name, kind, name, if(is_listed, 'unused', 'missing') AS finding,
       coalesce(users, 0) AS referrers
FROM listed FULL JOIN used USING (factory_name, kind, name)
WHERE is_listed IS NULL OR users IS NULL
