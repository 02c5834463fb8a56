-- uses: session_rows, hit_rows, purchase_lines, fact_orders
WITH of_orders AS (
    SELECT strftime(date_id, '%Y-%m') AS year_month, sum(revenue::DECIMAL(38, 6)) AS ordered
    FROM (
        SELECT date_id, revenue FROM fact_orders
        UNION ALL
        SELECT date_id, hit.transaction.transactionRevenue / 1e6
        FROM hit_rows
        WHERE action_type = '6' AND hit.transaction.transactionId IS NULL AND copy_number = 1
    )
    GROUP BY ALL
), of_sessions AS (
    SELECT year_month, sum(totals.transactionRevenue) AS stated FROM session_rows GROUP BY ALL
), of_lines AS (
    SELECT year_month, sum(entry.localProductRevenue) AS itemised, sum(order_micros) AS repeated
    FROM purchase_lines
    GROUP BY ALL
)
SELECT year_month, coalesce(ordered, 0)::DOUBLE AS order_revenue,
       coalesce(stated, 0) / 1e6 AS session_revenue, coalesce(itemised, 0) / 1e6 AS product_revenue,
       coalesce(repeated, 0) / 1e6 AS reported_revenue,
       reported_revenue / nullif(order_revenue, 0) AS overstatement
FROM of_sessions LEFT JOIN of_orders USING (year_month) LEFT JOIN of_lines USING (year_month)
