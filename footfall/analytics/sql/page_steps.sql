-- uses: page_hits
SELECT user_id, path AS from_page,
       lead(path) OVER (PARTITION BY session_id, date ORDER BY hit_index) AS to_page
FROM page_hits
WHERE copy_number = 1 AND path IS NOT NULL
