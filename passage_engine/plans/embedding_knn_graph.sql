-- Reference SQL (DuckDB) for embedding_knn_graph, over the service tables as views.
WITH dimension AS (
    SELECT len(embedding) AS d FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) > 0
    GROUP BY d ORDER BY count(*) DESC, d ASC LIMIT 1
),
valid AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) = (SELECT d FROM dimension)
      AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
),
scored AS (
    SELECT a.vec_id, b.vec_id AS neighbor_id, list_reduce(list_transform(range(1, len(a.embedding) + 1), lambda i: (a.embedding[i]::DOUBLE - b.embedding[i]::DOUBLE) * (a.embedding[i]::DOUBLE - b.embedding[i]::DOUBLE)), lambda s, x: s + x) AS score
    FROM valid a JOIN valid b ON a.vec_id <> b.vec_id
)
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY score, neighbor_id)::INTEGER AS rank, neighbor_id, score
FROM scored QUALIFY rank <= 5
