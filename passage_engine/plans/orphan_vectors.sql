-- Reference SQL (DuckDB) for orphan_vectors, over the service tables as views.
SELECT chunk_int_id, count(*)::BIGINT AS n_entries FROM index_vectors v
WHERE NOT EXISTS (SELECT 1 FROM index_metadata m WHERE m.chunk_int_id = v.chunk_int_id)
GROUP BY chunk_int_id
