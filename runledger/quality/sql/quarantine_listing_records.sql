-- List every unsound listing page and every element that is no resource, with the reason.
SELECT listing_id, page_no, 0 AS element_no, if(page IS NULL, 'bad_json', 'no_value') AS reason,
       NULL::VARCHAR AS member
FROM landed_pages
WHERE NOT is_sound
UNION ALL
SELECT listing_id, page_no, element_no,
       if(json_type(element) = 'OBJECT', 'missing_member', 'not_object'),
       if(json_type(element) = 'OBJECT', lacking, NULL)
FROM elements
WHERE lacking IS NOT NULL
