-- Reference SQL (DuckDB) for generation_prompts, over the service tables as views.
SELECT request_id,
       'Answer the question based on the context below about coverage, capacity and load balancing (CCO-LB) problem in Sefl Optimization Networks (SON).' || chr(10) || chr(10) || 'Context:' || chr(10)
       || array_to_string(list_transform(retrieved_contexts, lambda x: '- ' || x), chr(10))
       || chr(10) || chr(10) || 'Question: ' || query || chr(10) || 'Answer:' AS prompt
FROM generation_requests
WHERE query IS NOT NULL AND retrieved_contexts IS NOT NULL
  AND len(list_filter(retrieved_contexts, lambda x: x IS NULL)) = 0
