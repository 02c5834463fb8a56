-- uses: user_combined
SELECT engagement_segment, users AS user_count, buyers AS purchasing_user_count,
       buyers / users AS conversion_rate, sessions / users AS avg_sessions,
       pageviews / with_pageviews AS avg_pageviews, duration AS avg_time_on_site,
       active_days / users AS avg_days_active, idle_days / users AS avg_days_since_last_active,
       transactions / users AS avg_transactions, revenue / users AS avg_revenue,
       order_values / users AS avg_transaction_value, revenue / users AS revenue_per_user,
       revenue AS total_segment_revenue,
       revenue / nullif(sum(revenue) OVER (), 0) AS pct_of_total_revenue,
       buying_days / users AS avg_purchase_days, purchase_age AS avg_days_since_purchase,
       revenue / nullif(pageviews, 0) AS revenue_per_pageview,
       revenue / scores AS revenue_to_engagement_ratio
FROM (
    SELECT engagement_segment, count(*) AS users,
           count(*) FILTER (total_transactions > 0) AS buyers,
           sum(total_sessions) AS sessions, sum(total_pageviews) AS pageviews,
           count(total_pageviews) AS with_pageviews, avg(avg_session_duration) AS duration,
           sum(days_active) AS active_days, sum(days_since_last_active) AS idle_days,
           coalesce(sum(total_transactions), 0) AS transactions,
           coalesce(sum(total_revenue::DECIMAL(38, 6)), 0)::DOUBLE AS revenue,
           coalesce(sum(avg_transaction_value), 0) AS order_values,
           coalesce(sum(purchase_days), 0) AS buying_days,
           avg(days_since_last_purchase) AS purchase_age, sum(engagement_score) AS scores
    FROM user_combined
    GROUP BY ALL
)
