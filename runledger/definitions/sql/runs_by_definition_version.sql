-- Show whether a new version of a workflow fails more often or runs slower than the last.
SELECT run.factory_name, pipeline_name, etag, count(*) AS runs,
       count(*) FILTER (status = 'Failed') AS failed, min(started_at) AS first_start,
       avg(duration_in_ms) FILTER (status = 'Succeeded' AND duration_in_ms >= 0) AS mean_ms
FROM (
    SELECT *, (
        SELECT last(listing_id ORDER BY listed_at, listing_id) FROM complete_listings AS known
        WHERE known.factory_name = runs.factory_name AND api_name = 'GetPipelines'
          AND listed_at <= started_at
    ) AS in_force
    FROM runs
    WHERE status IN ('Succeeded', 'Failed') AND started_at IS NOT NULL
) AS run
LEFT JOIN named_resources ON listing_id = in_force AND name = pipeline_name
GROUP BY ALL
