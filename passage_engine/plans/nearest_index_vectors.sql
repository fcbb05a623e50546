-- Reference SQL (DuckDB) for nearest_index_vectors, over the service tables as views.
WITH dimension AS (
    SELECT len(embedding) AS d FROM (SELECT DISTINCT chunk_id, embedding FROM chunk_vectors)
    WHERE embedding IS NOT NULL AND len(embedding) > 0
    GROUP BY d ORDER BY count(*) DESC, d ASC LIMIT 1
),
tagged AS (
    SELECT c.*, len(c.embedding)::INTEGER AS length, (SELECT d FROM dimension)::INTEGER AS dim,
           CASE WHEN c.embedding IS NULL THEN 'null'
                WHEN len(c.embedding) = 0 THEN 'empty'
                WHEN len(c.embedding) <> (SELECT d FROM dimension) THEN 'wrong_length'
                WHEN len(list_filter(c.embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'non_finite'
           END AS reason
    FROM (SELECT DISTINCT * FROM chunk_vectors) c
),
valid AS (SELECT * FROM tagged WHERE reason IS NULL),
entries AS (SELECT DISTINCT chunk_int_id, embedding FROM index_vectors),
scored AS (
    SELECT v.chunk_id, e.chunk_int_id AS index_int_id, list_reduce(list_transform(range(1, len(v.embedding) + 1), lambda i: (v.embedding[i]::DOUBLE - e.embedding[i]::DOUBLE) * (v.embedding[i]::DOUBLE - e.embedding[i]::DOUBLE)), lambda s, x: s + x) AS score
    FROM valid v, entries e
)
SELECT chunk_id, row_number() OVER (PARTITION BY chunk_id ORDER BY score, index_int_id)::INTEGER AS rank, index_int_id, score
FROM scored QUALIFY rank <= 5
