-- uses: hit_rows
WITH counted_hits AS (
    SELECT action_type, hit
    FROM hit_rows
    WHERE action_type IN ('6', '7') AND copy_number = 1
    QUALIFY action_type = '7' OR hit.transaction.transactionId IS NULL OR 1 = row_number() OVER (
        PARTITION BY session_id, action_type, hit.transaction.transactionId
        ORDER BY hit.transaction.transactionRevenue IS NULL, date_id, hit_index)
)
SELECT product_id, sold AS units_sold, returned AS units_refunded,
       returned / nullif(sold, 0) AS refund_rate, earned / 1e6 AS revenue,
       paid_back / 1e6 AS refunded_value, (earned - paid_back) / 1e6 AS net_revenue
FROM (
    SELECT entry.productSKU AS product_id,
           coalesce(sum(entry.productQuantity) FILTER (action_type = '6'), 0)::BIGINT AS sold,
           coalesce(sum(entry.productQuantity) FILTER (action_type = '7'), 0)::BIGINT AS returned,
           coalesce(sum(entry.localProductRevenue) FILTER (action_type = '6'), 0) AS earned,
           coalesce(sum(entry.productPrice * entry.productQuantity) FILTER (action_type = '7'), 0)
               AS paid_back
    FROM (SELECT action_type, unnest(hit.product) AS entry FROM counted_hits)
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
