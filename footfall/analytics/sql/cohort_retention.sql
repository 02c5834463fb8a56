-- uses: visitor_months
WITH members AS (
    SELECT user_id, cohort,
           unnest(range(date_diff('month', cohort, (SELECT max(month) FROM visitor_months)) + 1))
               AS months_since
    FROM (SELECT user_id, min(month) AS cohort FROM visitor_months GROUP BY ALL)
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_since, count(*) AS cohort_size,
       count(sessions) AS active_users, count(sessions) / count(*) AS retention_rate
FROM members
LEFT JOIN visitor_months AS active
    ON active.user_id = members.user_id AND month = cohort + to_months(months_since)
GROUP BY ALL
