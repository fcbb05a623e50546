-- Reference SQL (DuckDB) for exact_duplicate_chunks, over the service tables as views.
SELECT sha256(content) AS content_sha256,
       count(DISTINCT (source, page_num, chunk_index))::BIGINT AS n_positions,
       count(DISTINCT source)::BIGINT AS n_sources, count(DISTINCT chunk_id)::BIGINT AS n_chunks
FROM chunk_vectors GROUP BY content HAVING count(DISTINCT (source, page_num, chunk_index)) >= 2
