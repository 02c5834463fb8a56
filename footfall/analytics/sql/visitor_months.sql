-- uses: session_rows
SELECT user_id, date_trunc('month', date_id)::DATE AS month, count(DISTINCT visitId) AS sessions
FROM session_rows
GROUP BY ALL
