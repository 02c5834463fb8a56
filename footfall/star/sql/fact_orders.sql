-- uses: hit_rows
SELECT session_id, t.transactionId AS transaction_id, user_id, date_id,
       t.transactionRevenue / 1e6 AS revenue, t.transactionTax / 1e6 AS tax,
       t.transactionShipping / 1e6 AS shipping,
       coalesce(len(quantities), 0) AS line_count,
       coalesce(list_sum(quantities), 0)::BIGINT AS units,
       count(*) OVER one_order AS purchase_hits
FROM (
    SELECT *, hit.transaction AS t,
           [p.productQuantity FOR p IN hit.product IF p.productSKU IS NOT NULL] AS quantities
    FROM hit_rows
    WHERE copy_number = 1 AND action_type = '6' AND hit.transaction.transactionId IS NOT NULL
)
WINDOW one_order AS (PARTITION BY session_id, t.transactionId)
QUALIFY row_number() OVER (one_order ORDER BY t.transactionRevenue IS NULL, date_id, hit_index) = 1
