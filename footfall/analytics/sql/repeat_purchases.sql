-- uses: session_rows
SELECT purchase_number, count(*) AS buyers, count(days) AS repeat_buyers,
       count(days) / count(*) AS repeat_rate, avg(days) AS avg_days_to_next,
       median(days) AS median_days_to_next
FROM (
    SELECT row_number() OVER timeline AS purchase_number,
           lead(date_id) OVER timeline - date_id AS days
    FROM (SELECT DISTINCT user_id, date_id FROM session_rows WHERE converted)
    WINDOW timeline AS (PARTITION BY user_id ORDER BY date_id)
)
GROUP BY ALL
