-- uses: session_rows
SELECT session_id, user_id, date_id, traffic_source_id, visitNumber AS visit_number,
       totals.visits, totals.hits AS total_hits, totals.pageviews, totals.bounces,
       totals.timeOnSite AS time_on_site, totals.transactions,
       totals.transactionRevenue / 1e6 AS transaction_revenue, totals.newVisits AS new_visits
FROM session_rows
