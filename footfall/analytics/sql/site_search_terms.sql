-- uses: hit_rows
SELECT lower(trim(hit.page.searchKeyword, ' ')) AS term, count(*) AS searches,
       count(DISTINCT session_id) AS sessions, count(*) FILTER (later_pages = 0) AS exit_searches,
       count(DISTINCT session_id) FILTER (later_purchases > 0) AS converting_sessions,
       converting_sessions / sessions AS conversion_rate
FROM (
    SELECT *, count(*) FILTER (hit.type = 'PAGE') OVER rest AS later_pages,
           count(*) FILTER (action_type = '6') OVER rest AS later_purchases
    FROM hit_rows
    WHERE copy_number = 1
    WINDOW rest AS (
        PARTITION BY session_id, date ORDER BY hit_index
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
)
WHERE hit.type = 'PAGE' AND term <> ''
GROUP BY term
