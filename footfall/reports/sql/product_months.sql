-- uses: purchase_lines
SELECT *, lag(units) OVER timeline AS units_before, lag(micros) OVER timeline AS micros_before,
       if(units_before > 0, units_before, NULL) AS units_base,
       if(micros_before > 0, micros_before, NULL) AS micros_base
FROM (
    SELECT product_id, year_month, sum(entry.productQuantity)::BIGINT AS units,
           sum(entry.localProductRevenue) AS micros
    FROM purchase_lines
    WHERE date_id >= DATE '2024-11-20'
    GROUP BY ALL
)
WINDOW timeline AS (PARTITION BY product_id ORDER BY year_month)
