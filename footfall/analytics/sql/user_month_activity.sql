-- uses: visitor_months
SELECT user_id, strftime(month, '%Y-%m') AS year_month,
       CASE WHEN active.sessions IS NULL THEN 'churned'
            WHEN was_active THEN 'retained'
            WHEN month = min(month) OVER (PARTITION BY user_id) THEN 'new'
            ELSE 'returning' END AS status,
       coalesce(active.sessions, 0) AS sessions
FROM visitor_months AS active
FULL JOIN (
    SELECT user_id, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_active
    FROM visitor_months
) USING (user_id, month)
WHERE month <= (SELECT max(month) FROM visitor_months)
