-- uses: user_retention, monthly_channel_leaders
SELECT user_retention.*,
       retained_users / previous_active_users AS retention_rate,
       current_active_users - retained_users AS new_users,
       (new_users - churned_users) / previous_active_users AS growth_rate,
       CASE sign(churn_rate - lag(churn_rate) OVER timeline)
           WHEN 1 THEN 'Increasing Churn' WHEN -1 THEN 'Decreasing Churn' ELSE 'Stable Churn'
       END AS churn_trend,
       avg(churn_rate) OVER (timeline ROWS 2 PRECEDING) AS rolling_avg_churn_rate,
       top_traffic_source, top_device_category
FROM user_retention LEFT JOIN monthly_channel_leaders ON year_month = current_month
WINDOW timeline AS (ORDER BY current_month)
