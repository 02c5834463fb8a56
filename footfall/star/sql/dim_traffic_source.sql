-- uses: session_rows
SELECT traffic_source_id, t.source, t.medium, t.campaign, t.adContent AS ad_content, t.keyword,
       t.adwordsClickInfo.adNetworkType AS ad_network_type, t.isTrueDirect AS is_direct
FROM (SELECT traffic_source_id, trafficSource AS t FROM session_rows)
GROUP BY ALL
