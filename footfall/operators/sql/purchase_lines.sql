-- uses: product_rows
SELECT *,
       hit.transaction.transactionId AS transaction_id,
       hit.transaction.transactionRevenue AS order_micros
FROM product_rows
WHERE action_type = '6'
