-- uses: user_engagement
SELECT user_id, total_pageviews, avg_session_duration, days_active,
       ntile(3) OVER (ORDER BY total_pageviews NULLS FIRST, user_id)::INT AS pageview_segment,
       ntile(3) OVER (ORDER BY avg_session_duration NULLS FIRST, user_id)::INT AS duration_segment,
       ntile(3) OVER (ORDER BY days_active, user_id)::INT AS frequency_segment,
       (pageview_segment + duration_segment + frequency_segment) / 3 AS engagement_score,
       if(engagement_score <= 1.2, 'Low', if(engagement_score <= 2.2, 'Medium', 'High'))
           AS engagement_segment
FROM user_engagement
