-- One row per token of each post, with its position from 0.
WITH t AS (
  SELECT doc_id, regexp_extract_all(text, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+') AS toks FROM stored_posts
)
SELECT doc_id, CAST(pos - 1 AS INTEGER) AS position, toks[pos] AS token
FROM t, range(1, len(toks) + 1) r(pos)
WHERE toks IS NOT NULL
