-- uses: session_rows, monthly_active_users
WITH last_rows AS (
    SELECT user_id, strftime(date_id + INTERVAL 1 MONTH, '%Y-%m') AS current_month,
           trafficSource.source, trafficSource.medium, device.deviceCategory AS device_category
    FROM session_rows
    WHERE date_id >= DATE '2024-04-20'
    QUALIFY row_number() OVER (
        PARTITION BY user_id, year_month ORDER BY visitStartTime DESC, visitId DESC, date DESC
    ) = 1
)
SELECT current_month, source, medium, device_category, count(*) AS previous_active_users,
       count(back.user_id) AS retained_users, count(*) - count(back.user_id) AS churned_users,
       avg((back.user_id IS NULL)::INT) AS churn_rate
FROM last_rows
LEFT JOIN monthly_active_users AS back
    ON back.user_id = last_rows.user_id AND back.year_month = current_month
WHERE current_month IN (SELECT year_month FROM monthly_active_users)
GROUP BY ALL
