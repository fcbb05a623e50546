-- Distances between the sources of each language by their words, and the words that mark a source.
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents
), tokens AS (
  SELECT id, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), terms AS (
  SELECT lang, term, count(*) AS n FROM tokens GROUP BY ALL HAVING count(DISTINCT id) >= 10
), sizes AS (
  SELECT lang, count(*) AS v, sum(n) AS n FROM terms GROUP BY lang
), used AS (
  SELECT t.lang, t.source, t.term, count(*) AS n FROM tokens t SEMI JOIN terms k ON k.lang = t.lang AND k.term = t.term GROUP BY ALL
), sources AS (
  SELECT g.lang, g.source, coalesce(sum(u.n), 0) AS n FROM (SELECT DISTINCT lang, source FROM docs) g LEFT JOIN used u USING (lang, source) GROUP BY ALL
), shares AS (
  SELECT s.lang, s.source, k.term, coalesce(u.n, 0) AS n,
    1 + (1000000000::HUGEINT * (coalesce(u.n, 0) + 2)) // (s.n + 2 * z.v) AS p,
    1 + (1000000000::HUGEINT * (k.n + 2)) // (z.n + 2 * z.v) AS q
  FROM sources s JOIN sizes z USING (lang) JOIN terms k USING (lang) LEFT JOIN used u ON u.lang = s.lang AND u.source = s.source AND u.term = k.term
), priced AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), results AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN priced p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM results
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
