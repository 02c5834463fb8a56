-- uses: embedding_cosines
WITH RECURSIVE links AS (
    SELECT vec_id, partner FROM embedding_cosines WHERE cosine >= 0.9
), reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT partner, origin FROM reached JOIN links USING (vec_id)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached
GROUP BY vec_id
