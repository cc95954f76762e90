WITH RECURSIVE crc32 (doc_id, bits, register) AS (
  SELECT doc_id, 0, 4294967295::BIGINT FROM documents
  UNION ALL
  SELECT doc_id, bits + 1, xor(register >> 1, 3988292384 * (xor(register, digit >> (bits % 8)) & 1))
  FROM (SELECT *, ascii(substr(doc_id::VARCHAR, bits // 8 + 1)) AS digit FROM crc32)
  WHERE bits < 8 * length(doc_id::VARCHAR)
),
folds AS (
  SELECT doc_id, xor(arg_max(register, bits), 4294967295) % 10 = 0 AS held_out FROM crc32 GROUP BY ALL
),
tokens AS (
  SELECT doc_id, held_out,
    unnest(list_append(regexp_extract_all(
      translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x20\x09-\x0D]+'
    ), ' end')) AS token
  FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS total, count(*) AS different FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, total AS train_tokens,
  sum(log10((coalesce(n, 0) + 1e-1) / (total + 1e-1 * (different + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
