-- uses: product_rows
WITH carts AS (
    SELECT session_id, product_id, '6' IN list(action_type) AS bought,
           '4' IN list(action_type) AS removed,
           sum(entry.productPrice * entry.productQuantity) FILTER (action_type = '3') AS micros
    FROM product_rows
    WHERE copy_number = 1
    GROUP BY session_id, product_id
    HAVING '3' IN list(action_type)
)
SELECT product_id, count(*) AS cart_sessions, count(*) FILTER (bought) AS purchased_sessions,
       count(*) FILTER (NOT bought) AS abandoned_sessions,
       count(*) FILTER (removed AND NOT bought) AS removed_sessions,
       abandoned_sessions / cart_sessions AS abandonment_rate,
       coalesce(sum(micros) FILTER (NOT bought), 0) / 1e6 AS abandoned_value
FROM carts
GROUP BY product_id
