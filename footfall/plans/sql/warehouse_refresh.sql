-- uses: star_schema_build, catalog_ingest, churn_report, customer_purchase_report
-- uses: product_performance_report, traffic_source_report, engagement_report
SELECT table_name AS output_name, row_count FROM star_schema_build
UNION ALL SELECT 'catalog_ingest', count(*) FROM catalog_ingest
UNION ALL SELECT 'churn_report', count(*) FROM churn_report
UNION ALL SELECT 'customer_purchase_report', count(*) FROM customer_purchase_report
UNION ALL SELECT 'product_performance_report', count(*) FROM product_performance_report
UNION ALL SELECT 'traffic_source_report', count(*) FROM traffic_source_report
UNION ALL SELECT 'engagement_report', count(*) FROM engagement_report
