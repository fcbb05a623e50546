-- Reference SQL (DuckDB) for repaired_vectors, over the service tables as views.
SELECT chunk_int_id, min(embedding) AS embedding, (count(*) - 1)::BIGINT AS n_dropped
FROM index_vectors v WHERE EXISTS (SELECT 1 FROM index_metadata m WHERE m.chunk_int_id = v.chunk_int_id)
GROUP BY chunk_int_id
