WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
        AND len(embedding) > 0
        AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_sum(list_transform(list_zip(query.vector, other.vector), lambda p: p[1] * p[2]))::BIGINT AS score
    FROM usable AS query
    JOIN usable AS other ON other.vec_id != query.vec_id AND len(other.vector) = len(query.vector)
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
