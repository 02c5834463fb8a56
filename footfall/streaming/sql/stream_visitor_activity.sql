-- uses: hit_rows
WITH moments AS (
    SELECT user_id, visitStartTime * 1000 + hit.time AS millis, count(*) AS all_hits,
           count(*) FILTER (hit.type = 'PAGE') AS pages,
           count(*) FILTER (action_type = '6') AS purchases
    FROM hit_rows
    WHERE copy_number = 1 AND hit.time IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (idle > 1800000) OVER (PARTITION BY user_id ORDER BY millis) AS visit
    FROM (
        SELECT *, millis - lag(millis) OVER (PARTITION BY user_id ORDER BY millis) AS idle
        FROM moments
    )
)
SELECT user_id, epoch_ms(min(millis)) AS started_at, epoch_ms(max(millis)) AS ended_at,
       sum(all_hits)::BIGINT AS hits, sum(pages)::BIGINT AS pageviews,
       sum(purchases)::BIGINT AS purchase_hits
FROM numbered
GROUP BY user_id, visit
