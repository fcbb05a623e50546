-- Reference SQL (DuckDB) for scan_documents, over the service tables as views.
WITH state AS (
    SELECT filename, arg_max(content, seq) AS content FROM uploads GROUP BY filename
)
SELECT '/data/' || filename AS path, filename AS source, content, octet_length(content)::BIGINT AS n_bytes
FROM state
WHERE suffix(filename, '.pdf') AND NOT contains(filename, '/') AND NOT starts_with(filename, '_')
  AND NOT starts_with(filename, '.') AND octet_length(content) > 0
