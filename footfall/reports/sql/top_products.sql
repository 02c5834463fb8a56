-- uses: purchase_lines, dim_product
SELECT product_id, product_name, product_category,
       sum(entry.productQuantity)::BIGINT AS total_quantity,
       sum(entry.localProductRevenue) / 1e6 AS total_revenue
FROM purchase_lines JOIN dim_product USING (product_id)
WHERE date_trunc('quarter', date_id) = DATE '2025-01-01'
GROUP BY ALL
ORDER BY total_quantity DESC NULLS LAST, product_id, product_name NULLS FIRST,
         product_category NULLS FIRST
LIMIT 10
