-- uses: session_rows
WITH counts AS (
    SELECT trafficSource.medium AS medium, date_id, count(*) AS sessions
    FROM session_rows
    WHERE copy_number = 1
    GROUP BY ALL
), calendar AS (
    SELECT medium,
           unnest(generate_series(min(date_id), (SELECT max(date_id) FROM counts), INTERVAL 1 DAY))
               ::DATE AS date_id
    FROM counts
    GROUP BY medium
), days AS (
    SELECT medium, date_id, coalesce(max(sessions), 0) AS sessions
    FROM (FROM counts UNION ALL BY NAME FROM calendar)
    GROUP BY ALL
), judged AS (
    SELECT today.date_id, today.medium, today.sessions, median(past.sessions) AS expected
    FROM days AS today
    JOIN days AS past
        ON past.medium IS NOT DISTINCT FROM today.medium
        AND dayofweek(past.date_id) = dayofweek(today.date_id)
        AND today.date_id - past.date_id BETWEEN 7 AND 56
    GROUP BY ALL
    HAVING count(*) >= 4
)
SELECT date_id, medium, if(sessions > expected, 'spike', 'drop') AS alert, sessions,
       expected AS expected_sessions, (sessions - expected) / sqrt(expected + 1) AS deviations
FROM judged
WHERE abs(deviations) >= 5 AND (sessions >= 2 * expected OR expected >= 2 * sessions)
