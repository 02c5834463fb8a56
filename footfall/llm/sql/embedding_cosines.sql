WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
)
SELECT one.vec_id, other.vec_id AS partner,
       list_cosine_similarity(one.vector, other.vector) AS cosine
FROM usable AS one JOIN usable AS other ON one.vec_id <> other.vec_id
