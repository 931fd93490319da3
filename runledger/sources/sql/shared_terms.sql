WITH RECURSIVE

-- Every readable time text of the feeds, with its instant in UTC.
instants AS (
    SELECT text,
           try_cast(regexp_extract(text, '^.{19}(\.\d{1,6})?') AS TIMESTAMP) - to_minutes(
               CASE text[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
               * coalesce(try_cast(text[-5:-4] AS INT) * 60 + try_cast(text[-2:] AS INT), 0)
           ) AS instant
    FROM (
        SELECT unnest([activity_run_start, activity_run_end]) AS text FROM activity_run_feed
        UNION SELECT unnest([run_start, run_end]) FROM workflow_run_feed
        UNION SELECT unnest([
            trigger_run_timestamp,
            try_cast(properties AS JSON) ->> '$.windowStart',
            try_cast(properties AS JSON) ->> '$.windowEnd'
        ]) FROM trigger_run_feed
    )
    WHERE regexp_full_match(
        text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
    )
),

-- The newest record of each activity run, workflow run and trigger run.
activities AS (
    SELECT feed.*, starts.instant AS started_at, ends.instant AS ended_at,
           try_cast(input AS JSON) AS input_json,
           try_cast(output AS JSON) AS output_json,
           try_cast(error AS JSON) AS error_json
    FROM activity_run_feed AS feed
    LEFT JOIN instants AS starts ON starts.text = activity_run_start
    LEFT JOIN instants AS ends ON ends.text = activity_run_end
    WHERE pipeline_run_id IS NOT NULL AND activity_run_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pipeline_run_id, activity_run_id ORDER BY last_updated DESC, record_id DESC
    ) = 1
),
runs AS (
    SELECT feed.*, starts.instant AS started_at, ends.instant AS ended_at
    FROM workflow_run_feed AS feed
    LEFT JOIN instants AS starts ON starts.text = run_start
    LEFT JOIN instants AS ends ON ends.text = run_end
    WHERE run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY last_updated DESC, record_id DESC) = 1
),
firings AS (
    SELECT feed.*, instant AS fired_at
    FROM trigger_run_feed AS feed
    LEFT JOIN instants ON text = trigger_run_timestamp
    WHERE trigger_run_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trigger_run_id ORDER BY last_updated DESC, record_id DESC
    ) = 1
),

-- Successful copies that took time and tell how many bytes they read.
measured_copies AS (
    SELECT *, (output_json ->> '$.dataRead')::BIGINT AS bytes_read
    FROM activities
    WHERE activity_type = 'Copy' AND status = 'Succeeded' AND duration_in_ms > 0
      AND json_type(output_json, '$.dataRead') LIKE '%BIGINT'
),

-- The datasets that each successful activity read and wrote.
flows AS (
    SELECT factory_name, activity_type, last_updated,
           if(json_type(input_json, '$.source.dataset') = 'VARCHAR',
              input_json ->> '$.source.dataset', NULL) AS source,
           if(json_type(input_json, '$.sink.dataset') = 'VARCHAR',
              input_json ->> '$.sink.dataset', NULL) AS sink
    FROM activities
    WHERE status = 'Succeeded'
),

-- What the next activity sync asks for.
activity_window AS (
    SELECT coalesce(max(etl_update_ts), TIMESTAMP '2024-03-31') - INTERVAL 1 DAY AS window_start,
           TIMESTAMP '2024-03-31' AS window_end
    FROM stored_activity_runs
),
queue AS (
    SELECT run_id, run.etl_update_ts,
           if(count(pipeline_run_id) = 0, 'never_loaded', 'in_progress') AS reason,
           row_number() OVER (ORDER BY run.etl_update_ts, run_id) AS queue_position
    FROM stored_workflow_runs AS run
    LEFT JOIN stored_activity_runs AS activity ON pipeline_run_id = run_id
    GROUP BY run_id, run.etl_update_ts
    HAVING count(pipeline_run_id) = 0 OR bool_or(activity.status = 'InProgress')
),

-- From pages to current definitions.
landed_pages AS (
    SELECT DISTINCT listing_id, page_no, try_cast(body AS JSON) AS page,
           coalesce(json_type(page, '$.value') = 'ARRAY', false) AS is_sound,
           coalesce(json_type(page, '$.nextLink') <> 'NULL', false) AS has_link
    FROM listing_pages
),
elements AS (
    SELECT *, list_filter(
               ['id', 'name', 'type', 'properties', 'etag'],
               lambda member: NOT list_contains(json_keys(element), member)
           )[1] AS lacking
    FROM (
        SELECT listing_id, page_no, unnest(page -> '$.value[*]') AS element,
               generate_subscripts(page -> '$.value[*]', 1)::INT AS element_no
        FROM landed_pages
        WHERE is_sound
    )
),
complete_listings AS (
    SELECT listings.*, pages
    FROM listings
    JOIN (
        SELECT listing_id, min(page_no) AS pages
        FROM landed_pages WHERE page_no >= 1 AND NOT has_link GROUP BY listing_id
    ) USING (listing_id)
    WHERE pages = (
        SELECT count(*) FROM landed_pages AS p
        WHERE p.listing_id = listings.listing_id AND is_sound AND page_no BETWEEN 1 AND pages
    )
),
latest_listings AS (
    SELECT * FROM complete_listings
    QUALIFY row_number() OVER (
        PARTITION BY factory_name, api_name ORDER BY listed_at DESC, listing_id DESC
    ) = 1
),
resources AS (
    SELECT listing_id, factory_name, api_name, page_no, element_no,
           if(json_type(element, '$.id') = 'VARCHAR', element ->> '$.id', NULL) AS id,
           if(json_type(element, '$.name') = 'VARCHAR', element ->> '$.name', NULL) AS name,
           if(json_type(element, '$.etag') = 'VARCHAR', element ->> '$.etag', NULL) AS etag,
           element -> '$.properties' AS properties
    FROM elements JOIN complete_listings USING (listing_id)
    WHERE page_no BETWEEN 1 AND pages AND lacking IS NULL
),
named_resources AS (
    SELECT * FROM resources
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, name ORDER BY page_no DESC, element_no DESC
    ) = 1
),
definitions AS (
    SELECT * FROM named_resources SEMI JOIN latest_listings USING (listing_id)
),

-- The activities of the current workflows at any depth, and the dataset edges that they declare.
defined_activities AS (
    SELECT factory_name, name AS pipeline_name, position::VARCHAR AS path,
           NULL::JSON AS parent, activity
    FROM definitions,
         unnest(properties -> '$.activities[*]') WITH ORDINALITY AS _(activity, position)
    WHERE api_name = 'GetPipelines' AND json_type(activity) = 'OBJECT'
    UNION ALL
    SELECT factory_name, pipeline_name, path || '.' || position, activity, child
    FROM defined_activities,
         unnest(activity -> '$.typeProperties.activities[*]') WITH ORDINALITY AS _(child, position)
    WHERE json_type(child) = 'OBJECT'
),
declared_edges AS (
    SELECT DISTINCT factory_name, pipeline_name, input ->> '$' AS source, output ->> '$' AS sink
    FROM defined_activities,
         unnest(activity -> '$.inputs[*].referenceName') AS inputs(input),
         unnest(activity -> '$.outputs[*].referenceName') AS outputs(output)
    WHERE json_type(input) = 'VARCHAR' AND json_type(output) = 'VARCHAR'
)

