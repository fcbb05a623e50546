-- Reference SQL (DuckDB) for source_ingest_summary, over the service tables as views.
WITH dimension AS (
    SELECT len(embedding) AS d FROM (SELECT DISTINCT chunk_id, embedding FROM chunk_vectors)
    WHERE embedding IS NOT NULL AND len(embedding) > 0
    GROUP BY d ORDER BY count(*) DESC, d ASC LIMIT 1
),
tagged AS (
    SELECT c.*, len(c.embedding)::INTEGER AS length, (SELECT d FROM dimension)::INTEGER AS dim,
           CASE WHEN c.embedding IS NULL THEN 'null'
                WHEN len(c.embedding) = 0 THEN 'empty'
                WHEN len(c.embedding) <> (SELECT d FROM dimension) THEN 'wrong_length'
                WHEN len(list_filter(c.embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'non_finite'
           END AS reason
    FROM (SELECT DISTINCT * FROM chunk_vectors) c
)
SELECT c.source, count(*)::BIGINT AS n_rows, count(DISTINCT c.chunk_id)::BIGINT AS n_chunks,
       count(DISTINCT (c.page_num, c.chunk_index))::BIGINT AS n_positions,
       count(DISTINCT c.page_num)::BIGINT AS n_pages, max(c.page_num)::INTEGER AS max_page,
       min(c.ingested_at) AS first_ingested_at, max(c.ingested_at) AS last_ingested_at,
       count(DISTINCT CASE WHEN t.reason IS NOT NULL THEN c.chunk_id END)::BIGINT AS n_rejected
FROM chunk_vectors c LEFT JOIN (SELECT DISTINCT chunk_id, reason FROM tagged) t ON t.chunk_id = c.chunk_id
GROUP BY c.source
