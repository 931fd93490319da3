-- Flatten workflow definitions into one row per activity, at any depth of nesting.
SELECT factory_name, pipeline_name, path,
       if(json_type(activity, '$.name') = 'VARCHAR', activity ->> '$.name', NULL) AS activity_name,
       if(json_type(activity, '$.type') = 'VARCHAR', activity ->> '$.type', NULL) AS activity_type,
       if(json_type(parent, '$.name') = 'VARCHAR', parent ->> '$.name', NULL) AS parent_name,
       if(json_type(activity, '$.policy.retry') LIKE '%BIGINT',
          activity ->> '$.policy.retry', NULL)::BIGINT AS retry,
       if(json_type(activity, '$.typeProperties.pipeline.referenceName') = 'VARCHAR',
          activity ->> '$.typeProperties.pipeline.referenceName', NULL) AS called_workflow,
       list_sort(list_distinct([
           json_extract_string(need, '$')
           FOR need IN json_extract(activity, '$.dependsOn[*].activity')
           IF json_type(need) = 'VARCHAR'
       ])) AS depends_on
FROM defined_activities
