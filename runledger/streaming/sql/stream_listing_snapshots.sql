-- Assemble pages as they arrive, and switch a snapshot once a newer listing is complete.
SELECT factory_name, api_name, latest.listing_id, pages::BIGINT AS pages,
       count(element_no) - count(lacking) AS resources, count(lacking) AS rejected
FROM latest_listings AS latest
LEFT JOIN elements ON elements.listing_id = latest.listing_id AND page_no BETWEEN 1 AND pages
GROUP BY ALL
