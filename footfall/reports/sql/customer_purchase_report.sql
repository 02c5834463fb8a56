-- uses: top_customers, customer_months
SELECT user_id, country, device_category, year_month, micros / 1e6 AS monthly_revenue,
       transaction_count, total_revenue AS yearly_revenue,
       micros / nullif(yearly, 0) AS pct_of_yearly_spend,
       CASE WHEN micros * 8 > yearly THEN 'High Spending Month'
            WHEN micros * 24 < yearly THEN 'Low Spending Month'
            ELSE 'Normal Spending Month' END AS spending_pattern,
       100 * (micros - previous) / nullif(previous, 0) AS mom_change_pct
FROM (
    SELECT *, round(total_revenue * 1e6)::HUGEINT AS yearly,
           lag(micros) OVER (
               PARTITION BY user_id
               ORDER BY year_month, country NULLS FIRST, device_category NULLS FIRST
           ) AS previous
    FROM customer_months
    JOIN (SELECT * EXCLUDE (transaction_count) FROM top_customers) USING (user_id)
)
