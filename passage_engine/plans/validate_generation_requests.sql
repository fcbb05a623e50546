-- Reference SQL (DuckDB) for validate_generation_requests, over the service tables as views.
SELECT request_id,
       CASE WHEN query IS NULL THEN 'missing_query' WHEN retrieved_contexts IS NULL THEN 'missing_contexts'
            WHEN len(list_filter(retrieved_contexts, lambda x: x IS NULL)) > 0 THEN 'null_context' END AS error,
       len(retrieved_contexts)::INTEGER AS n_contexts
FROM generation_requests
