-- Reference SQL (DuckDB) for question_groups, over the service tables as views.
WITH n AS (
    SELECT *, lower(trim(regexp_replace(query, '[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS normalized
    FROM questions WHERE query IS NOT NULL
)
SELECT normalized, count(*)::BIGINT AS n_questions, min(query_id) AS first_query_id,
       count(CASE WHEN endpoint = 'search' THEN 1 END)::BIGINT AS n_search,
       count(CASE WHEN endpoint = 'answer' THEN 1 END)::BIGINT AS n_answer, min(asked_at) AS first_asked_at
FROM n WHERE length(normalized) > 0 GROUP BY normalized
