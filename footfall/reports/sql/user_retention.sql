-- uses: monthly_active_users
WITH audiences AS (
    SELECT year_month, (year_month || '-01')::DATE AS first_day, list(user_id) AS users
    FROM monthly_active_users
    GROUP BY ALL
)
SELECT now.year_month AS current_month, past.year_month AS previous_month,
       len(past.users) AS previous_active_users, len(now.users) AS current_active_users,
       len(list_intersect(past.users, now.users)) AS retained_users,
       previous_active_users - retained_users AS churned_users,
       churned_users / previous_active_users AS churn_rate
FROM audiences AS past JOIN audiences AS now ON now.first_day = past.first_day + INTERVAL 1 MONTH
