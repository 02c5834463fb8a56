-- uses: traffic_months, dim_traffic_source
-- Each figure is a single division of integers, so exact halves and thresholds stay exact.
SELECT year_month, source, medium, campaign, sessions, converting_sessions,
       round(10000 * converting_sessions / sessions) / 100 AS conversion_rate_pct,
       round(micros / (sessions * 10000)) / 100 AS revenue_per_session,
       round(10000 * gain / (sessions * sessions_before)) / 100 AS conversion_rate_pct_point_change,
       round(10000 * gain / nullif(converting_before * sessions, 0)) / 100
           AS conversion_rate_pct_change,
       CASE WHEN change_pct IS NULL THEN 'First Month Data'
            WHEN change_pct > 15 THEN 'Strong Improvement'
            WHEN change_pct >= 5 THEN 'Moderate Improvement'
            WHEN change_pct >= -5 THEN 'Stable'
            WHEN change_pct >= -15 THEN 'Moderate Decline'
            ELSE 'Significant Decline' END AS conversion_trend
FROM (
    SELECT *, 100 * gain / nullif(converting_before * sessions, 0) AS change_pct
    FROM traffic_months
)
JOIN dim_traffic_source USING (traffic_source_id)
WHERE sessions >= 100
