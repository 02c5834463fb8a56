-- uses: listed_entries
SELECT product_id, count(*) FILTER (action_type = '0') AS impressions,
       count(*) FILTER (action_type = '1') AS list_clicks,
       count(*) FILTER (action_type = '2') AS detail_views,
       count(*) FILTER (action_type = '3') AS cart_adds,
       count(*) FILTER (action_type = '6') AS purchases,
       list_clicks / nullif(impressions, 0) AS click_through_rate,
       cart_adds / nullif(detail_views, 0) AS cart_to_view_rate,
       purchases / nullif(detail_views, 0) AS buy_to_view_rate
FROM listed_entries
WHERE action_type IN ('0', '1', '2', '3', '6')
GROUP BY product_id
