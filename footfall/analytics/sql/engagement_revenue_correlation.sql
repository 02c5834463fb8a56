-- uses: user_engagement, user_revenue
WITH metrics AS (
    SELECT unnest(['total_sessions', 'total_pageviews', 'avg_pageviews_per_session',
                   'avg_session_duration', 'days_active']) AS metric
), points AS (
    UNPIVOT (
        SELECT coalesce(total_revenue, 0) AS y, total_sessions, total_pageviews,
               avg_pageviews_per_session, avg_session_duration, days_active
        FROM user_engagement LEFT JOIN user_revenue USING (user_id)
    ) ON COLUMNS(* EXCLUDE (y)) INTO NAME metric VALUE x
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY metric ORDER BY x)
               + (count(*) OVER (PARTITION BY metric, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY metric ORDER BY y)
               + (count(*) OVER (PARTITION BY metric, y) - 1) / 2 AS y_rank
    FROM points
)
SELECT metric, count(x) AS users,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
FROM metrics LEFT JOIN ranked USING (metric)
GROUP BY metric
