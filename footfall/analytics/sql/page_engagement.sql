-- uses: page_hits
SELECT path AS page_id, page_section, count(*) AS pageviews, count(DISTINCT user_id) AS visitors,
       count(*) FILTER (is_last) AS exits, avg(is_last::INT) AS exit_rate,
       avg(seconds) FILTER (seconds >= 0) AS avg_seconds,
       median(seconds) FILTER (seconds >= 0) AS median_seconds
FROM (
    SELECT *, lead(hit_index) OVER in_row IS NULL AS is_last,
           (lead(hit.time) OVER in_row - hit.time) / 1000 AS seconds
    FROM page_hits
    WHERE copy_number = 1
    WINDOW in_row AS (PARTITION BY session_id, date ORDER BY hit_index)
)
GROUP BY ALL
