-- uses: session_rows
WITH calendar AS (
    SELECT unnest(generate_series(min(date_id), max(date_id), INTERVAL 1 DAY))::DATE AS date_id
    FROM session_rows
)
SELECT date_id, count(DISTINCT user_id) FILTER (seen = date_id) AS daily_users,
       count(DISTINCT user_id) FILTER (seen > date_id - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d, daily_users / nullif(users_30d, 0) AS stickiness
FROM calendar
LEFT JOIN (SELECT DISTINCT user_id, date_id AS seen FROM session_rows)
    ON seen BETWEEN date_id - 29 AND date_id
GROUP BY date_id
