-- uses: hit_rows
SELECT entry.productSKU AS product_id, action_type, entry
FROM (SELECT action_type, unnest(hit.product) AS entry FROM hit_rows WHERE copy_number = 1)
WHERE product_id IS NOT NULL
