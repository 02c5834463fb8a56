-- uses: top_products, product_months
-- Each figure is a single division of integers, so exact halves and thresholds stay exact.
SELECT year_month, product_id, product_name, product_category, units AS monthly_quantity,
       micros / 1e6 AS monthly_revenue,
       round(10000 * (units - units_base) / units_base) / 100 AS quantity_growth_pct,
       round(10000 * (micros - micros_base) / micros_base) / 100 AS revenue_growth_pct,
       CASE WHEN growth_pct IS NULL THEN 'First Month Data'
            WHEN growth_pct > 25 THEN 'Strong Growth'
            WHEN growth_pct >= 10 THEN 'Moderate Growth'
            WHEN growth_pct >= -10 THEN 'Stable'
            WHEN growth_pct >= -25 THEN 'Moderate Decline'
            ELSE 'Significant Decline' END AS growth_trend,
       if(abs(growth_pct) > 25, 'Significant Fluctuation', 'Normal Variation')
           AS fluctuation_status
FROM (SELECT *, 100 * (units - units_base) / units_base AS growth_pct FROM product_months)
JOIN top_products USING (product_id)
