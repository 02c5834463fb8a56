-- uses: session_rows
SELECT user_id, count(DISTINCT visitId) AS total_sessions,
       sum(totals.pageviews)::BIGINT AS total_pageviews,
       sum(totals.timeOnSite) / count(totals.timeOnSite) AS avg_session_duration,
       sum(totals.pageviews) / count(totals.pageviews) AS avg_pageviews_per_session,
       count(DISTINCT date) AS days_active, max(date_id) AS last_active_date
FROM session_rows
WHERE date_id >= DATE '2025-02-19'
GROUP BY ALL
