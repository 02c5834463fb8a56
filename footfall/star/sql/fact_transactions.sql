-- uses: product_rows
SELECT md5(session_id || '-' || hit.hitNumber || '-' || product_id) AS transaction_item_id,
       session_id, user_id, date_id, product_id, hit.transaction.transactionId AS transaction_id,
       hit.hitNumber AS hit_number, hit.time AS hit_time, action_type,
       entry.productQuantity AS quantity, entry.productPrice / 1e6 AS product_price,
       entry.localProductRevenue / 1e6 AS product_revenue,
       hit.transaction.transactionRevenue / 1e6 AS transaction_revenue,
       hit.transaction.transactionTax / 1e6 AS transaction_tax,
       hit.transaction.transactionShipping / 1e6 AS transaction_shipping
FROM product_rows
