-- uses: monthly_channel_sessions
SELECT year_month,
       first(source ORDER BY of_source DESC, source NULLS FIRST) AS top_traffic_source,
       first(device_category ORDER BY of_device DESC, device_category NULLS FIRST)
           AS top_device_category
FROM (
    SELECT *, sum(sessions) OVER (PARTITION BY year_month, source) AS of_source,
           sum(sessions) OVER (PARTITION BY year_month, device_category) AS of_device
    FROM monthly_channel_sessions
)
GROUP BY ALL
