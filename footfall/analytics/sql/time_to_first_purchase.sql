-- uses: session_rows
WITH visitors AS (
    SELECT first(trafficSource.medium ORDER BY date_id, visitStartTime, visitId) AS medium,
           bool_or(converted) AS bought,
           coalesce(min(date_id) FILTER (converted), (SELECT max(date_id) FROM session_rows))
               - min(date_id) AS days
    FROM session_rows
    GROUP BY user_id
), durations AS (
    SELECT medium, days,
           (sum(count(*)) OVER (PARTITION BY medium ORDER BY days DESC))::BIGINT AS at_risk,
           count(*) FILTER (bought) AS buyers, count(*) FILTER (NOT bought) AS censored
    FROM visitors
    GROUP BY medium, days
)
SELECT *, 1 - product(1 - buyers / at_risk) OVER (PARTITION BY medium ORDER BY days)
              AS purchase_probability
FROM durations
