-- uses: session_rows, dim_traffic_source, dim_user
SELECT year_month, source, medium, device_category, country,
       count(DISTINCT session_id) AS sessions
FROM session_rows JOIN dim_traffic_source USING (traffic_source_id) JOIN dim_user USING (user_id)
WHERE date_id >= DATE '2024-04-20'
GROUP BY ALL
