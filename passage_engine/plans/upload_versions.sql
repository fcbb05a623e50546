-- Reference SQL (DuckDB) for upload_versions, over the service tables as views.
SELECT seq, filename, '/data/' || filename AS hdfs_path,
       row_number() OVER (PARTITION BY filename ORDER BY seq)::INTEGER AS version,
       seq = max(seq) OVER (PARTITION BY filename) AS is_latest, octet_length(content)::BIGINT AS n_bytes
FROM (SELECT DISTINCT seq, filename, content FROM uploads)
