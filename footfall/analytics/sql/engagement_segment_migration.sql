-- uses: session_rows, user_segments
WITH earlier AS (
    SELECT user_id,
           ntile(3) OVER (ORDER BY sum(totals.pageviews) NULLS FIRST, user_id)
           + ntile(3) OVER (
               ORDER BY sum(totals.timeOnSite) / count(totals.timeOnSite) NULLS FIRST, user_id)
           + ntile(3) OVER (ORDER BY count(DISTINCT date), user_id) AS thirds
    FROM session_rows
    WHERE date_id BETWEEN DATE '2024-11-20' AND DATE '2025-02-18'
    GROUP BY user_id
), moves AS (
    SELECT CASE WHEN thirds = 3 THEN 'Low' WHEN thirds <= 6 THEN 'Medium'
                WHEN thirds <= 9 THEN 'High' ELSE 'Inactive' END AS from_segment,
           coalesce(engagement_segment, 'Inactive') AS to_segment, count(*) AS user_count
    FROM earlier FULL JOIN user_segments USING (user_id)
    GROUP BY ALL
)
SELECT *, user_count / sum(user_count) OVER (PARTITION BY from_segment) AS share FROM moves
