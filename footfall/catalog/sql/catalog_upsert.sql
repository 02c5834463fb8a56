-- uses: listings
SELECT id, title, price, description, category, image,
       rating.rate AS rating_rate, rating.count AS rating_count,
       min(snapshot_at) OVER (PARTITION BY id) AS first_seen_at,
       max(snapshot_at) OVER (PARTITION BY id) AS last_seen_at,
       snapshot_at = (SELECT max(snapshot_at) FROM catalog_snapshots) AS is_listed
FROM listings
QUALIFY snapshot_at = last_seen_at
