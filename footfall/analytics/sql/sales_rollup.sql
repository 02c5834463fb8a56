-- uses: purchase_lines
SELECT grouping(year_month, product_category, device_category)::INT AS rollup_level,
       year_month, product_category, device_category, count(*) AS lines,
       coalesce(sum(entry.productQuantity), 0)::BIGINT AS units,
       coalesce(sum(entry.localProductRevenue), 0) / 1e6 AS revenue,
       count(DISTINCT user_id) AS buyers
FROM (
    SELECT *, entry.v2ProductCategory AS product_category, device.deviceCategory AS device_category
    FROM purchase_lines
    WHERE copy_number = 1
)
GROUP BY CUBE (year_month, product_category, device_category)
HAVING count(*) > 0
