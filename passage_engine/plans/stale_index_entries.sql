-- Reference SQL (DuckDB) for stale_index_entries, over the service tables as views.
WITH own AS (SELECT chunk_id, max(ingested_at) AS at FROM chunk_vectors GROUP BY chunk_id),
pos AS (SELECT source, page_num, chunk_index, chunk_id, max(ingested_at) AS at FROM chunk_vectors GROUP BY ALL),
newest AS (
    SELECT source, page_num, chunk_index, chunk_id AS newer_chunk_id FROM (SELECT DISTINCT * FROM chunk_vectors)
    QUALIFY row_number() OVER (PARTITION BY source, page_num, chunk_index ORDER BY ingested_at DESC, chunk_id) = 1
)
SELECT m.chunk_id, m.chunk_int_id, m.source, m.page_num, m.chunk_index, n.newer_chunk_id
FROM index_metadata m JOIN own o ON o.chunk_id = m.chunk_id
JOIN newest n ON n.source = m.source AND n.page_num = m.page_num AND n.chunk_index = m.chunk_index
WHERE EXISTS (SELECT 1 FROM pos p WHERE p.source = m.source AND p.page_num = m.page_num AND p.chunk_index = m.chunk_index
              AND p.chunk_id <> m.chunk_id AND p.at > o.at)
