-- uses: purchase_lines, dim_user
SELECT user_id, country, device_category, sum(order_micros) / 1e6 AS total_revenue,
       count(DISTINCT transaction_id) AS transaction_count
FROM purchase_lines JOIN dim_user USING (user_id)
WHERE date_id >= DATE '2024-05-20'
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, user_id, country NULLS FIRST, device_category NULLS FIRST
LIMIT 5
