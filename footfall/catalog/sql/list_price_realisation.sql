-- uses: listings, purchase_lines
WITH sales AS (
    SELECT year_month, product_id, entry.productQuantity AS quantity, entry.productPrice AS micros,
           nullif(lower(trim(entry.v2ProductName, ' ')), '') AS name_key,
           (SELECT max(snapshot_at) FROM (SELECT DISTINCT snapshot_at FROM catalog_snapshots)
            WHERE epoch(snapshot_at) <= visitStartTime) AS snapshot_at
    FROM purchase_lines
    WHERE copy_number = 1 AND quantity > 0 AND micros IS NOT NULL
), prices AS (
    SELECT lower(trim(title, ' ')) AS name_key, snapshot_at, min(price) AS list_price
    FROM listings
    WHERE price > 0
    GROUP BY ALL
)
SELECT year_month, product_id, sum(quantity)::BIGINT AS units,
       coalesce(sum(quantity) FILTER (list_price > 0), 0)::BIGINT AS listed_units,
       coalesce(sum(quantity) FILTER (micros < round(list_price * 1e6)), 0)::BIGINT
           AS discounted_units,
       coalesce(sum(quantity * micros) FILTER (list_price > 0), 0) / 1e6 AS paid_value,
       coalesce(sum(quantity * list_price), 0) AS list_value,
       paid_value / nullif(list_value, 0) AS price_ratio
FROM sales LEFT JOIN prices USING (name_key, snapshot_at)
GROUP BY year_month, product_id
