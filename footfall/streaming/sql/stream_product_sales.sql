-- uses: purchase_lines
SELECT epoch_ms(visitStartTime * 1000 + coalesce(hit.time, 0))::DATE AS sale_date, product_id,
       count(*) AS lines, coalesce(sum(entry.productQuantity), 0)::BIGINT AS units,
       coalesce(sum(entry.localProductRevenue), 0) / 1e6 AS revenue
FROM purchase_lines
WHERE copy_number = 1
GROUP BY ALL
