-- Group data locations into the sets that must be migrated or recovered together.
WITH RECURSIVE located AS (
    SELECT factory_name, name, properties ->> '$.typeProperties.location' AS location
    FROM definitions
    WHERE api_name = 'GetDatasets'
      AND json_type(properties, '$.typeProperties.location') = 'VARCHAR'
),
links AS (
    SELECT unnest([one.location, other.location]) AS here,
           unnest([other.location, one.location]) AS there
    FROM declared_edges AS edge
    JOIN located AS one ON one.factory_name = edge.factory_name AND one.name = source
    JOIN located AS other ON other.factory_name = edge.factory_name AND other.name = sink
),
connected AS (
    SELECT location, location AS peer FROM located
    UNION
    SELECT location, there FROM connected JOIN links ON here = peer
)
SELECT location, min(peer) AS component, count(*) AS component_size
FROM connected
GROUP BY location
