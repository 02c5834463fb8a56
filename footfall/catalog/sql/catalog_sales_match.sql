-- uses: listings, purchase_lines
WITH listed AS (
    SELECT lower(trim(title, ' ')) AS name_key, count(*) AS ids, min(price) AS list_price
    FROM listings
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM catalog_snapshots)
    GROUP BY ALL
), sold AS (
    SELECT lower(trim(entry.v2ProductName, ' ')) AS name_key,
           count(DISTINCT product_id) AS sku_count, sum(entry.productQuantity) AS quantity,
           sum(entry.localProductRevenue) AS micros
    FROM purchase_lines
    WHERE copy_number = 1
    GROUP BY ALL
)
SELECT name_key,
       if(ids IS NULL, 'sales_only', if(sku_count IS NULL, 'catalog_only', 'matched'))
           AS match_status,
       coalesce(ids, 0) AS catalog_products, list_price, coalesce(sku_count, 0) AS skus,
       coalesce(quantity, 0)::BIGINT AS units, coalesce(micros, 0) / 1e6 AS revenue
FROM listed FULL JOIN sold USING (name_key)
WHERE name_key <> ''
