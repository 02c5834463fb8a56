-- uses: traffic_months
SELECT year_month, traffic_source_id, sessions, converting_sessions, micros / 1e6 AS revenue,
       converting_sessions / sessions AS conversion_rate, revenue / sessions AS revenue_per_session,
       converting_before / sessions_before AS prev_month_conversion_rate,
       gain / (sessions * sessions_before) AS conversion_rate_change,
       100 * gain / nullif(converting_before * sessions, 0) AS conversion_rate_pct_change
FROM traffic_months
