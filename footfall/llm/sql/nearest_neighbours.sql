-- uses: embedding_cosines
SELECT query_id, rank, partner AS vec_id, cosine AS score
FROM (
    SELECT vec_id AS query_id, partner, cosine,
           (row_number() OVER (PARTITION BY vec_id ORDER BY cosine DESC, partner))::INTEGER AS rank
    FROM embedding_cosines
    WHERE vec_id % 50 = 0
)
WHERE rank <= 5
