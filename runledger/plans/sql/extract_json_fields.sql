-- Read each page's link, its number of elements and, from an error body, the error's code.
SELECT listing_id, page_no,
       if(json_type(page, '$.nextLink') = 'VARCHAR', page ->> '$.nextLink', NULL) AS next_link,
       if(is_sound, json_array_length(page, '$.value'), NULL)::INT AS elements,
       if(json_type(page, '$.error.code') = 'VARCHAR', page ->> '$.error.code', NULL) AS error_code
FROM landed_pages
