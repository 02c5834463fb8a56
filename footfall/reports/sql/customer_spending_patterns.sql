-- uses: customer_months
SELECT user_id, year_month, micros / 1e6 AS monthly_revenue, transaction_count,
       yearly / 1e6 AS yearly_revenue, micros / nullif(yearly, 0) AS pct_of_yearly_spend,
       CASE WHEN micros * 8 > yearly THEN 'High Spending Month'
            WHEN micros * 24 < yearly THEN 'Low Spending Month'
            ELSE 'Normal Spending Month' END AS spending_pattern,
       100 * (micros - previous) / nullif(previous, 0) AS mom_change_pct
FROM (
    SELECT *, sum(micros) OVER (PARTITION BY user_id) AS yearly,
           lag(micros) OVER (PARTITION BY user_id ORDER BY year_month) AS previous
    FROM customer_months
)
