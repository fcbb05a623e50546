-- Reference SQL (DuckDB) for index_stats, over the service tables as views.
WITH per_id AS (SELECT chunk_int_id, count(*) AS n FROM index_vectors GROUP BY chunk_int_id)
SELECT (SELECT count(*) FROM index_vectors)::BIGINT AS n_entries,
       (SELECT count(*) FROM per_id)::BIGINT AS n_ids,
       (SELECT count(*) FROM per_id WHERE n > 1)::BIGINT AS n_repeated_ids,
       (SELECT count(*) FROM per_id WHERE chunk_int_id < 0)::BIGINT AS n_negative_ids,
       (SELECT count(*) FROM per_id p WHERE NOT EXISTS (SELECT 1 FROM index_metadata m WHERE m.chunk_int_id = p.chunk_int_id))::BIGINT AS n_orphan_ids,
       (SELECT count(*) FROM index_metadata)::BIGINT AS n_metadata,
       (SELECT count(*) FROM index_metadata m WHERE NOT EXISTS (SELECT 1 FROM index_vectors v WHERE v.chunk_int_id = m.chunk_int_id))::BIGINT AS n_metadata_without_vector,
       (SELECT CASE WHEN min(len(embedding)) = max(len(embedding)) THEN min(len(embedding)) END FROM index_vectors)::INTEGER AS dim
