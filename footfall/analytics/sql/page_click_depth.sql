-- uses: page_steps
WITH RECURSIVE links AS (
    SELECT DISTINCT from_page, to_page FROM page_steps WHERE from_page <> to_page
), reached (page_id, depth, via_page) USING KEY (page_id) AS (
    SELECT DISTINCT from_page, 0, NULL::VARCHAR FROM page_steps WHERE from_page = '/'
    UNION ALL
    SELECT to_page, min(depth) + 1, min(from_page)
    FROM reached JOIN links ON from_page = page_id
    WHERE to_page NOT IN (SELECT page_id FROM recurring.reached)
    GROUP BY to_page
)
SELECT page_id, depth, via_page
FROM (SELECT DISTINCT from_page AS page_id FROM page_steps) LEFT JOIN reached USING (page_id)
