-- uses: session_rows
WITH audiences AS (
    SELECT year_month, date_trunc('month', date_id) AS first_day, list(DISTINCT user_id) AS users
    FROM session_rows
    GROUP BY ALL
)
SELECT now.year_month, len(now.users) AS active_users,
       len(coalesce(past.users, [])) AS previous_active_users,
       len(list_intersect(coalesce(past.users, []), now.users)) AS retained_users,
       previous_active_users - retained_users AS churned_users,
       churned_users / nullif(previous_active_users, 0) AS churn_rate
FROM audiences AS now
LEFT JOIN audiences AS past ON now.first_day = past.first_day + INTERVAL 1 MONTH
