-- Reference SQL (DuckDB) for duplicate_index_ids, over the service tables as views.
SELECT chunk_int_id, count(*)::BIGINT AS n_entries, count(DISTINCT embedding)::BIGINT AS n_vectors
FROM index_vectors GROUP BY chunk_int_id HAVING count(*) > 1
