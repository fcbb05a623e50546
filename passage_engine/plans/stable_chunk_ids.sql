-- Reference SQL (DuckDB) for stable_chunk_ids, over the service tables as views.
WITH s AS (
    SELECT DISTINCT chunk_id,
           sha256(source || chr(31) || page_num::VARCHAR || chr(31) || chunk_index::VARCHAR || chr(31) || content) AS h
    FROM chunk_vectors
), u AS (
    SELECT chunk_id, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
           || '-' || substr(h, 21, 12) AS stable_chunk_id FROM s
)
SELECT chunk_id, stable_chunk_id,
       (CASE WHEN ('0x' || substr(sha256(stable_chunk_id), 1, 16))::UBIGINT::HUGEINT >= 9223372036854775808
             THEN ('0x' || substr(sha256(stable_chunk_id), 1, 16))::UBIGINT::HUGEINT - 18446744073709551616
             ELSE ('0x' || substr(sha256(stable_chunk_id), 1, 16))::UBIGINT::HUGEINT END)::BIGINT AS stable_int_id
FROM u
