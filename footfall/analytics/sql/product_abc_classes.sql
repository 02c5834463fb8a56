-- uses: purchase_lines
SELECT product_id, micros / 1e6 AS revenue, row_number() OVER best_first AS revenue_rank,
       sum(micros) OVER best_first / sum(micros) OVER () AS cumulative_share,
       CASE WHEN (sum(micros) OVER best_first - micros) * 100 < sum(micros) OVER () * 80 THEN 'A'
            WHEN (sum(micros) OVER best_first - micros) * 100 < sum(micros) OVER () * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT product_id, sum(entry.localProductRevenue) AS micros
    FROM purchase_lines
    WHERE copy_number = 1 AND date_id >= DATE '2024-05-20'
    GROUP BY ALL
)
WHERE micros > 0
WINDOW best_first AS (ORDER BY micros DESC, product_id)
