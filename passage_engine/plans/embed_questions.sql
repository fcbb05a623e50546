-- Reference SQL (DuckDB) for embed_questions, over the service tables as views.
WITH qv_words AS (
    SELECT query_id AS id, unnest(regexp_extract_all(query, '[^\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS w FROM (SELECT * FROM questions WHERE query IS NOT NULL)
),
qv_slots AS (
    SELECT id, ('0x' || substr(md5(w), 1, 8))::UBIGINT AS h FROM qv_words
),
qv_counts AS (
    SELECT id, (h % 64)::INTEGER AS b,
           sum(CASE WHEN h < 2147483648 THEN 1 ELSE -1 END)::DOUBLE AS v
    FROM qv_slots GROUP BY id, b
),
qv_norms AS (
    SELECT id, sqrt(sum(v * v)) AS n FROM qv_counts GROUP BY id
),
qv AS (
    SELECT g.id,
           list(CASE WHEN coalesce(nr.n, 0) > 0 THEN (coalesce(c.v, 0) / nr.n)::FLOAT ELSE 0::FLOAT END
                ORDER BY g.b) AS emb
    FROM (SELECT query_id AS id, r.range AS b FROM (SELECT * FROM questions WHERE query IS NOT NULL), range(64) r) g
    LEFT JOIN qv_counts c ON c.id = g.id AND c.b = g.b
    LEFT JOIN qv_norms nr ON nr.id = g.id
    GROUP BY g.id
)
SELECT id AS query_id, emb AS embedding FROM qv
