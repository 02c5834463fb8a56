-- uses: session_rows, page_hits
WITH landings AS (
    SELECT session_id, string_split(first(path ORDER BY date, hit_index), '?')[1] AS landing_path
    FROM page_hits
    GROUP BY session_id
), outcomes AS (
    SELECT session_id, bool_and(coalesce(totals.bounces, 0) > 0) AS bounced,
           bool_or(converted) AS bought, sum(totals.transactionRevenue) AS micros
    FROM session_rows
    WHERE copy_number = 1
    GROUP BY ALL
)
SELECT landing_path, count(*) AS sessions, count(*) FILTER (bounced) AS bounced_sessions,
       count(*) FILTER (bought) AS converting_sessions, avg(bounced::INT) AS bounce_rate,
       avg(bought::INT) AS conversion_rate, coalesce(sum(micros), 0) / 1e6 AS revenue
FROM landings JOIN outcomes USING (session_id)
GROUP BY ALL
