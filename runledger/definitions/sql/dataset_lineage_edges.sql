-- Set the lineage that workflows declare against the copies that really ran.
SELECT factory_name, source AS source_dataset, sink AS sink_dataset,
       count(pipeline_name) AS workflows, count(last_updated) AS copies,
       max(last_updated) AS last_copied
FROM (
    SELECT * FROM declared_edges
    UNION ALL BY NAME
    SELECT * FROM flows WHERE activity_type = 'Copy' AND source IS NOT NULL AND sink IS NOT NULL
)
GROUP BY ALL
