-- Split the three run feeds into valid records and rejects, and say why each reject failed.
WITH checked AS (
    SELECT 'activity_run_feed' AS feed, record_id, count(*) AS copies,
           MAP {'pipeline_run_id': pipeline_run_id, 'activity_run_id': activity_run_id} AS null_key,
           MAP {'activity_run_start': activity_run_start,
                'activity_run_end': activity_run_end} AS bad_time,
           MAP {'additional_properties': additional_properties,
                'input': input, 'output': output, 'error': error} AS bad_json
    FROM activity_run_feed GROUP BY ALL
    UNION ALL
    SELECT 'workflow_run_feed', record_id, count(*), MAP {'run_id': run_id},
           MAP {'run_start': run_start, 'run_end': run_end},
           MAP {'additional_properties': additional_properties, 'parameters': parameters,
                'run_dimensions': run_dimensions, 'invoked_by': invoked_by}
    FROM workflow_run_feed GROUP BY ALL
    UNION ALL
    SELECT 'trigger_run_feed', record_id, count(*), MAP {'trigger_run_id': trigger_run_id},
           MAP {'trigger_run_timestamp': trigger_run_timestamp},
           MAP {'additional_properties': additional_properties, 'properties': properties,
                'triggered_pipelines': triggered_pipelines, 'run_dimension': run_dimension,
                'dependency_status': dependency_status}
    FROM trigger_run_feed GROUP BY ALL
),
cells AS (
    SELECT feed, record_id, copies, reason, unnest(map_keys(cells)) AS bad_column,
           unnest(map_values(cells)) AS cell, generate_subscripts(map_keys(cells), 1) AS position
    FROM checked UNPIVOT (cells FOR reason IN (null_key, bad_time, bad_json))
)
SELECT feed, record_id, reason, bad_column, copies
FROM cells LEFT JOIN instants ON text = cell
WHERE CASE reason WHEN 'null_key' THEN cell IS NULL
                  WHEN 'bad_time' THEN cell IS NOT NULL AND instant IS NULL
                  ELSE NOT json_valid(cell) END
QUALIFY row_number() OVER (
    PARTITION BY feed, record_id
    ORDER BY list_position(['null_key', 'bad_time', 'bad_json'], reason), position
) = 1
