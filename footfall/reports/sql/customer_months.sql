-- uses: purchase_lines
SELECT user_id, year_month, sum(order_micros) AS micros,
       count(DISTINCT transaction_id) AS transaction_count
FROM purchase_lines
WHERE date_id >= DATE '2024-05-20'
GROUP BY ALL
