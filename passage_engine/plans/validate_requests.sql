-- Reference SQL (DuckDB) for validate_requests, over the service tables as views.
SELECT query_id, endpoint, query, top_k::INTEGER AS top_k,
       CASE WHEN query IS NULL THEN 'missing_query' WHEN top_k <= 0 THEN 'bad_top_k' END AS error
FROM (
    SELECT query_id, endpoint, query,
           coalesce(top_k, CASE endpoint WHEN 'search' THEN 5 WHEN 'answer' THEN 3 END) AS top_k
    FROM questions
)
