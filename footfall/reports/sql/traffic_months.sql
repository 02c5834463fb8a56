-- uses: session_rows
SELECT *, lag(sessions) OVER timeline AS sessions_before,
       lag(converting_sessions) OVER timeline AS converting_before,
       converting_sessions * sessions_before - converting_before * sessions AS gain
FROM (
    SELECT year_month, traffic_source_id, count(DISTINCT session_id) AS sessions,
           count(DISTINCT session_id) FILTER (converted) AS converting_sessions,
           sum(totals.transactionRevenue) AS micros
    FROM session_rows
    WHERE date_id >= DATE '2024-11-20'
    GROUP BY ALL
)
WINDOW timeline AS (PARTITION BY traffic_source_id ORDER BY year_month)
