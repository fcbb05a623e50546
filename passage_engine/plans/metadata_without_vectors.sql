-- Reference SQL (DuckDB) for metadata_without_vectors, over the service tables as views.
SELECT chunk_id, chunk_int_id, source FROM index_metadata m
WHERE NOT EXISTS (SELECT 1 FROM index_vectors v WHERE v.chunk_int_id = m.chunk_int_id)
