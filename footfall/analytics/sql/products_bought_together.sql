-- uses: purchase_lines
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT session_id, product_id FROM purchase_lines)
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM contents AS a JOIN contents AS b USING (session_id)
    WHERE a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, pair_baskets / baskets_a AS confidence_a_to_b,
       pair_baskets / baskets_b AS confidence_b_to_a,
       pair_baskets * (SELECT count(DISTINCT session_id) FROM contents) / (baskets_a * baskets_b)
           AS lift
FROM pairs
WHERE pair_baskets >= 2
