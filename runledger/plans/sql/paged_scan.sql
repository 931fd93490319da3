-- Read every listing up to its page cap, and tell if it is complete, truncated or broken.
WITH RECURSIVE sound_pages AS MATERIALIZED (
    SELECT listing_id, page_no, has_link, json_array_length(page, '$.value')::BIGINT AS size
    FROM landed_pages
    WHERE is_sound
),
reading AS (
    SELECT listing_id, coalesce(api_limit, 500) AS cap, 0::BIGINT AS pages_read,
           0::BIGINT AS elements, true AS goes_on
    FROM listings
    UNION ALL
    SELECT listing_id, cap, pages_read + 1, elements + size, has_link
    FROM reading JOIN sound_pages USING (listing_id)
    WHERE goes_on AND page_no = pages_read + 1 AND (pages_read < cap OR page_no = 1)
)
SELECT listing_id,
       CASE WHEN NOT goes_on THEN 'complete'
            WHEN pages_read >= cap AND pages_read > 0 THEN 'truncated'
            ELSE 'broken' END AS outcome,
       pages_read, elements
FROM reading
QUALIFY pages_read = max(pages_read) OVER (PARTITION BY listing_id)
