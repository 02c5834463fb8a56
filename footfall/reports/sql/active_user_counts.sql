-- uses: monthly_active_users
SELECT year_month, count(*) AS active_users FROM monthly_active_users GROUP BY ALL
