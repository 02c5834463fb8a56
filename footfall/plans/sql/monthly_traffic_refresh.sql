-- uses: corrected_sessions
WITH web_sessions AS (SELECT * FROM corrected_sessions)
SELECT year_month, traffic_source_id, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (converted) AS converting_sessions,
       sum(totals.transactionRevenue) / 1e6 AS revenue
FROM (${session_rows})
GROUP BY ALL
