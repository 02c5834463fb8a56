SELECT *
FROM catalog_snapshots
WHERE id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY id, snapshot_at)
