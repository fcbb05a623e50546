-- Reference SQL (DuckDB) for vector_dimensions, over the service tables as views.
SELECT len(embedding)::INTEGER AS length, count(*)::BIGINT AS n_rows,
       count(DISTINCT chunk_id)::BIGINT AS n_chunks, count(DISTINCT source)::BIGINT AS n_sources
FROM chunk_vectors GROUP BY 1
