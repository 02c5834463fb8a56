-- uses: user_engagement, user_segments, user_revenue
SELECT user_id, engagement_segment, engagement_score, total_sessions, total_pageviews,
       avg_session_duration, days_active,
       DATE '2025-05-20' - last_active_date AS days_since_last_active,
       total_transactions, total_revenue, avg_transaction_value, purchase_days,
       coalesce(user_revenue.last_purchase_date, DATE '1900-01-01') AS last_purchase_date,
       DATE '2025-05-20' - user_revenue.last_purchase_date AS days_since_last_purchase
FROM user_engagement
JOIN (SELECT user_id, engagement_segment, engagement_score FROM user_segments) USING (user_id)
LEFT JOIN user_revenue USING (user_id)
