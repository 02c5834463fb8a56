-- uses: product_rows
WITH timed AS (
    SELECT user_id, product_id, action_type, epoch_ms(visitStartTime * 1000 + hit.time) AS moment
    FROM product_rows
    WHERE hit.time IS NOT NULL
)
SELECT added.user_id, added.product_id, added.moment AS added_at,
       min(bought.moment) AS purchased_at,
       if(min(bought.moment) IS NULL, 'not_purchased', 'purchased') AS status
FROM timed AS added
LEFT JOIN timed AS bought
    ON bought.action_type = '6'
    AND bought.user_id = added.user_id AND bought.product_id = added.product_id
    AND bought.moment BETWEEN added.moment AND added.moment + INTERVAL 24 HOUR
WHERE added.action_type = '3'
GROUP BY added.user_id, added.product_id, added.moment
