-- uses: listings
WITH periods AS (
    SELECT id, price, min(snapshot_at) AS valid_from, count(*) AS snapshots
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_at)
                  - row_number() OVER (PARTITION BY id, price ORDER BY snapshot_at) AS island
        FROM listings
    )
    GROUP BY id, price, island
)
SELECT id, valid_from, lead(valid_from) OVER timeline AS valid_to, price, snapshots,
       lag(price) OVER timeline AS previous_price,
       if(previous_price > 0, (price - previous_price) / previous_price * 100, NULL) AS change_pct
FROM periods
WINDOW timeline AS (PARTITION BY id ORDER BY valid_from)
