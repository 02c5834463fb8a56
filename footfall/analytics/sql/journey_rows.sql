-- uses: session_rows
SELECT user_id, visitStartTime, trafficSource.source, trafficSource.medium, converted,
       coalesce(totals.transactionRevenue, 0) / 1e6 AS worth,
       row_number() OVER (PARTITION BY user_id ORDER BY visitStartTime, visitId, date) AS place
FROM session_rows
WHERE copy_number = 1
