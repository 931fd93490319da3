-- Follow each failed run down through its calls to the activity where the failure began.
WITH RECURSIVE culprits AS (
    SELECT pipeline_run_id AS run_id, activity_run_id, activity_name,
           if(json_type(error_json, '$.errorCode') = 'VARCHAR',
              error_json ->> '$.errorCode', NULL) AS error_code,
           if(activity_type = 'ExecutePipeline'
                  AND json_type(output_json, '$.pipelineRunId') = 'VARCHAR',
              output_json ->> '$.pipelineRunId', NULL) AS called
    FROM activities
    WHERE status = 'Failed'
      AND coalesce(activity_type, '') NOT IN ('ForEach', 'IfCondition', 'Until')
    QUALIFY row_number() OVER (
        PARTITION BY pipeline_run_id ORDER BY last_updated, activity_run_id
    ) = 1
),
causes AS (
    SELECT run_id, run_id AS cause_run_id, activity_run_id AS cause_activity_run_id,
           activity_name AS cause_activity_name, error_code, 0 AS hops
    FROM culprits
    WHERE called IS NULL OR called NOT IN (SELECT run_id FROM culprits)
    UNION ALL
    SELECT culprits.run_id, cause_run_id, cause_activity_run_id, cause_activity_name,
           causes.error_code, hops + 1
    FROM causes JOIN culprits ON called = causes.run_id
)
SELECT run_id, causes.* EXCLUDE (run_id)
FROM runs LEFT JOIN causes USING (run_id)
WHERE status = 'Failed'
