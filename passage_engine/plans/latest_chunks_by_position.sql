-- Reference SQL (DuckDB) for latest_chunks_by_position, over the service tables as views.
SELECT chunk_id, chunk_int_id, source, page_num, chunk_index, content, embedding, ingested_at,
       count(DISTINCT chunk_id) OVER (PARTITION BY source, page_num, chunk_index)::BIGINT AS n_versions
FROM (SELECT DISTINCT * FROM chunk_vectors)
QUALIFY row_number() OVER (PARTITION BY source, page_num, chunk_index ORDER BY ingested_at DESC, chunk_id) = 1
