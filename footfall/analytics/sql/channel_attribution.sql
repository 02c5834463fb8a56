-- uses: journey_rows
WITH credits AS (
    SELECT touch.source, touch.medium, touch.place, sale.worth,
           count(*) OVER journey AS touches, min(touch.place) OVER journey AS first_place,
           coalesce(
               max(touch.place) FILTER (touch.source IS DISTINCT FROM '(direct)') OVER journey,
               sale.place
           ) AS closing_place
    FROM journey_rows AS sale
    JOIN journey_rows AS touch
        ON touch.user_id = sale.user_id AND touch.place <= sale.place
        AND touch.visitStartTime >= sale.visitStartTime - 30 * 24 * 3600
    WHERE sale.converted
    WINDOW journey AS (PARTITION BY sale.user_id, sale.place)
)
SELECT source, medium, sum(if(place = first_place, worth, 0)) AS first_touch_revenue,
       sum(if(place = closing_place, worth, 0)) AS last_non_direct_revenue,
       sum(worth / touches) AS linear_revenue, sum(1 / touches) AS linear_conversions
FROM credits
GROUP BY ALL
