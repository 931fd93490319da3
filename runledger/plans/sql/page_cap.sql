-- List the landed pages that lie within their listing's page cap.
SELECT listing_id, page_no, greatest(coalesce(api_limit, 500), 1) AS page_limit
FROM landed_pages JOIN listings USING (listing_id)
WHERE page_no BETWEEN 1 AND page_limit
