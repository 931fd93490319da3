-- List the dataset columns that were added, dropped or retyped between listings.
WITH schemas AS (
    SELECT listing_id, name AS dataset_name, properties -> '$.schema[*]' AS items
    FROM named_resources
    WHERE api_name = 'GetDatasets' AND json_type(properties, '$.schema') = 'ARRAY'
),
compared AS (
    SELECT pair.listing_id, new.dataset_name, factory_name, old.items AS old, new.items AS new
    FROM (
        SELECT *, lag(listing_id) OVER (
            PARTITION BY factory_name, api_name ORDER BY listed_at, listing_id
        ) AS previous_id
        FROM complete_listings
    ) AS pair
    JOIN schemas AS new ON new.listing_id = pair.listing_id
    JOIN schemas AS old ON old.listing_id = previous_id AND old.dataset_name = new.dataset_name
),
described AS (
    SELECT listing_id, dataset_name, item ->> '$.name' AS column_name, factory_name, side, position,
           if(json_type(item, '$.type') = 'VARCHAR', item ->> '$.type', NULL) AS type
    FROM (SELECT * FROM compared UNPIVOT (items FOR side IN (old, new))),
         unnest(items) WITH ORDINALITY AS _(item, position)
    WHERE json_type(item, '$.name') = 'VARCHAR'
)
SELECT listing_id, dataset_name, column_name, factory_name,
       CASE WHEN bool_and(side = 'new') THEN 'added'
            WHEN bool_and(side = 'old') THEN 'dropped' ELSE 'retyped' END AS change,
       last(type ORDER BY position) FILTER (side = 'old') AS old_type,
       last(type ORDER BY position) FILTER (side = 'new') AS new_type
FROM described
GROUP BY ALL
HAVING change <> 'retyped' OR old_type IS DISTINCT FROM new_type
