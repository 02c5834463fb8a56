-- uses: dim_date, dim_user, dim_traffic_source, dim_page, dim_product
-- uses: fact_sessions, fact_pageviews, fact_transactions
-- How many rows hold each key of each star table. The rollup row keeps an empty table listed.
SELECT table_name, key_column, key, if(is_total = 1, 0, copies) AS copies
FROM (
    SELECT 'dim_date', 'date_id', date_id::VARCHAR, count(*), grouping(date_id)
    FROM dim_date GROUP BY ROLLUP (date_id)
    UNION ALL
    SELECT 'dim_user', 'user_id', user_id, count(*), grouping(user_id)
    FROM dim_user GROUP BY ROLLUP (user_id)
    UNION ALL
    SELECT 'dim_traffic_source', 'traffic_source_id', traffic_source_id, count(*),
           grouping(traffic_source_id)
    FROM dim_traffic_source GROUP BY ROLLUP (traffic_source_id)
    UNION ALL
    SELECT 'dim_page', 'page_id', page_id, count(*), grouping(page_id)
    FROM dim_page GROUP BY ROLLUP (page_id)
    UNION ALL
    SELECT 'dim_product', 'product_id', product_id, count(*), grouping(product_id)
    FROM dim_product GROUP BY ROLLUP (product_id)
    UNION ALL
    SELECT 'fact_sessions', 'session_id', session_id, count(*), grouping(session_id)
    FROM fact_sessions GROUP BY ROLLUP (session_id)
    UNION ALL
    SELECT 'fact_pageviews', 'pageview_id', pageview_id, count(*), grouping(pageview_id)
    FROM fact_pageviews GROUP BY ROLLUP (pageview_id)
    UNION ALL
    SELECT 'fact_transactions', 'transaction_item_id', transaction_item_id, count(*),
           grouping(transaction_item_id)
    FROM fact_transactions GROUP BY ROLLUP (transaction_item_id)
) AS counted (table_name, key_column, key, copies, is_total)
