-- Reference SQL (DuckDB) for embedding_failures, over the service tables as views.
SELECT source, count(DISTINCT chunk_id)::BIGINT AS n_chunks,
       count(DISTINCT CASE WHEN len(embedding) = 0 THEN chunk_id END)::BIGINT AS n_failed,
       min(CASE WHEN len(embedding) = 0 THEN ingested_at END) AS first_failed_at
FROM chunk_vectors GROUP BY source
HAVING count(DISTINCT CASE WHEN len(embedding) = 0 THEN chunk_id END) > 0
