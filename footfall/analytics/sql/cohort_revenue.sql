-- uses: session_rows
WITH members AS (
    SELECT user_id, year_month AS cohort_month, trafficSource.medium AS medium, date_id AS joined,
           unnest(range(date_diff('month', date_id, (SELECT max(date_id) FROM session_rows)) + 1))
               AS months_since
    FROM (
        SELECT * FROM session_rows
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date, visitStartTime, visitId) = 1
    )
), cells AS (
    SELECT cohort_month, medium, months_since, count(DISTINCT members.user_id) AS cohort_size,
           coalesce(sum(totals.transactionRevenue), 0) AS micros
    FROM members
    LEFT JOIN session_rows AS visit
        ON visit.user_id = members.user_id AND copy_number = 1
        AND date_diff('month', joined, date_id) = months_since
    GROUP BY ALL
)
SELECT * EXCLUDE (micros), micros / 1e6 AS revenue,
       sum(micros) OVER (PARTITION BY cohort_month, medium ORDER BY months_since) / 1e6
           AS cumulative_revenue,
       cumulative_revenue / cohort_size AS revenue_per_user
FROM cells
