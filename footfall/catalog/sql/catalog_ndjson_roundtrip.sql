SELECT strftime(snapshot_at, 'products/products_%Y-%m-%d_%H-%M-%S.json') AS snapshot_name,
       id, title, price, description, category, image,
       rating.rate AS rating_rate, rating.count AS rating_count
FROM catalog_snapshots
