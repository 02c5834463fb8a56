-- uses: hit_rows
SELECT *, entry.productSKU AS product_id
FROM (SELECT *, unnest(hit.product) AS entry FROM hit_rows)
WHERE entry.productSKU IS NOT NULL AND action_type IN ('2', '3', '4', '5', '6')
