-- Raw rows with their derived keys; copy_number tells repeated rows apart.
SELECT *,
       fullVisitorId AS user_id,
       fullVisitorId || '-' || visitId AS session_id,
       strptime(date, '%Y%m%d')::DATE AS date_id,
       date[1:4] || '-' || date[5:6] AS year_month,
       trafficSource.source || '-' || trafficSource.medium
           || '-' || coalesce(trafficSource.campaign, 'not set')
           || '-' || coalesce(trafficSource.adContent, 'not set') AS traffic_source_id,
       coalesce(totals.transactions > 0, false) AS converted,
       row_number() OVER (PARTITION BY fullVisitorId, visitId, date) AS copy_number
FROM web_sessions
