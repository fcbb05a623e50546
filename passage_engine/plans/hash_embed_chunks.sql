-- Reference SQL (DuckDB) for hash_embed_chunks, over the service tables as views.
WITH cv AS (SELECT DISTINCT chunk_id, content FROM chunk_vectors),
ev_words AS (
    SELECT chunk_id AS id, unnest(regexp_extract_all(content, '[^\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS w FROM cv
),
ev_slots AS (
    SELECT id, ('0x' || substr(md5(w), 1, 8))::UBIGINT AS h FROM ev_words
),
ev_counts AS (
    SELECT id, (h % 64)::INTEGER AS b,
           sum(CASE WHEN h < 2147483648 THEN 1 ELSE -1 END)::DOUBLE AS v
    FROM ev_slots GROUP BY id, b
),
ev_norms AS (
    SELECT id, sqrt(sum(v * v)) AS n FROM ev_counts GROUP BY id
),
ev AS (
    SELECT g.id,
           list(CASE WHEN coalesce(nr.n, 0) > 0 THEN (coalesce(c.v, 0) / nr.n)::FLOAT ELSE 0::FLOAT END
                ORDER BY g.b) AS emb
    FROM (SELECT chunk_id AS id, r.range AS b FROM cv, range(64) r) g
    LEFT JOIN ev_counts c ON c.id = g.id AND c.b = g.b
    LEFT JOIN ev_norms nr ON nr.id = g.id
    GROUP BY g.id
)
SELECT id AS chunk_id, emb AS embedding FROM ev
