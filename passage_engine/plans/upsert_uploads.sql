-- Reference SQL (DuckDB) for upsert_uploads, over the service tables as views.
SELECT filename, '/data/' || filename AS hdfs_path, max(seq) AS seq, arg_max(content, seq) AS content,
       count(DISTINCT seq)::BIGINT AS n_versions
FROM uploads GROUP BY filename
