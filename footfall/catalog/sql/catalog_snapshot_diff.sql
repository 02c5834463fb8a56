-- uses: listings
WITH steps AS (
    SELECT snapshot_at AS later, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS earlier
    FROM (SELECT DISTINCT snapshot_at FROM catalog_snapshots)
    QUALIFY earlier IS NOT NULL
), compared AS (
    SELECT later, earlier, id,
           CASE WHEN old.line_id IS NULL THEN 'added' WHEN new.line_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           concat_ws(',',
               if(old.title IS DISTINCT FROM new.title, 'title', NULL),
               if(old.price IS DISTINCT FROM new.price, 'price', NULL),
               if(old.description IS DISTINCT FROM new.description, 'description', NULL),
               if(old.category IS DISTINCT FROM new.category, 'category', NULL),
               if(old.image IS DISTINCT FROM new.image, 'image', NULL),
               if(old.rating.rate IS DISTINCT FROM new.rating.rate, 'rating.rate', NULL),
               if(old.rating.count IS DISTINCT FROM new.rating.count, 'rating.count', NULL)
           ) AS fields
    FROM (SELECT * FROM listings JOIN steps ON snapshot_at = earlier) AS old
    FULL JOIN (SELECT * FROM listings JOIN steps ON snapshot_at = later) AS new
        USING (later, earlier, id)
)
SELECT later AS snapshot_at, earlier AS previous_snapshot_at, id, change_type,
       if(change_type = 'changed', fields, NULL) AS changed_fields
FROM compared
WHERE change_type <> 'changed' OR fields <> ''
