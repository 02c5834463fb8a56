-- uses: session_rows, hit_rows
WITH trails AS (
    SELECT session_id, string_agg(action_type, '' ORDER BY date, hit_index) AS trail
    FROM hit_rows
    WHERE copy_number = 1 AND len(action_type) = 1
    GROUP BY ALL
)
SELECT year_month, device.deviceCategory AS device_category, count(*) AS sessions,
       count(*) FILTER (trail LIKE '%2%') AS viewed,
       count(*) FILTER (trail LIKE '%2%3%') AS carted,
       count(*) FILTER (trail LIKE '%2%3%5%') AS checked_out,
       count(*) FILTER (trail LIKE '%2%3%5%6%') AS purchased,
       purchased / nullif(viewed, 0) AS completion_rate
FROM (SELECT DISTINCT ON (session_id) * FROM session_rows ORDER BY date)
LEFT JOIN trails USING (session_id)
GROUP BY year_month, device_category
