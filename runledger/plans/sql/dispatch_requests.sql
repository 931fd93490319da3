-- Validate each posted load request and fill in its defaults, without running it.
WITH judged AS (
    SELECT request_id, try_cast(body AS JSON) AS request,
           CASE WHEN json_type(request) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
                WHEN coalesce(request ->> '$.api_name', '') NOT IN (
                    'GetDatasets', 'GetPipelines', 'GetLinkedServices', 'GetTriggers',
                    'GetPipelineRuns', 'GetActivityRuns', 'GetTriggerRuns'
                ) THEN 'unknown_api'
                WHEN json_type(request, '$.resource_group') = 'VARCHAR'
                 AND json_type(request, '$.factory_name') = 'VARCHAR'
                 AND '' NOT IN (request ->> '$.resource_group', request ->> '$.factory_name')
                 AND coalesce(json_type(request, '$.api_limit'), 'NULL') IN ('NULL', 'UBIGINT')
                 AND coalesce(json_type(request, '$.watermark_offset'), 'NULL')
                     IN ('NULL', 'UBIGINT', 'DOUBLE')
                 AND coalesce(try_cast(request ->> '$.watermark_offset' AS DOUBLE), 0) >= 0
                THEN 'accepted'
                ELSE 'bad_argument' END AS outcome,
           if(outcome = 'accepted', request, NULL) AS accepted
    FROM load_requests
)
SELECT request_id, outcome,
       CASE outcome WHEN 'accepted' THEN 200 WHEN 'bad_argument' THEN 500 ELSE 400 END
           AS status_code,
       accepted ->> '$.api_name' AS api_name,
       accepted ->> '$.factory_name' AS factory_name,
       coalesce((accepted ->> '$.api_limit')::BIGINT,
                CASE api_name LIKE '%Runs' WHEN true THEN 999 WHEN false THEN 500 END) AS api_limit,
       coalesce((accepted ->> '$.watermark_offset')::DOUBLE,
                if(outcome = 'accepted', 1, NULL)) AS watermark_offset
FROM judged
