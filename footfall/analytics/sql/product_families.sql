-- uses: product_rows
WITH RECURSIVE names AS (
    SELECT DISTINCT product_id, lower(trim(entry.v2ProductName, ' ')) AS name FROM product_rows
), relatives (product_id, relative) AS (
    SELECT product_id, product_id FROM names
    UNION
    SELECT relatives.product_id, namesake.product_id
    FROM relatives
    JOIN names AS own ON own.product_id = relatives.relative
    JOIN names AS namesake USING (name)
    WHERE name NOT IN ('', '(not set)')
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size FROM relatives GROUP BY ALL
