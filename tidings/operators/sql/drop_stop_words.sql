-- Post text without stop-word tokens, other tokens joined by single spaces.
WITH t AS (
  SELECT doc_id, text, regexp_extract_all(text, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+') AS toks FROM stored_posts
), u AS (
  SELECT doc_id, toks[pos] AS tok, pos FROM t, range(1, len(toks) + 1) r(pos) WHERE toks IS NOT NULL
), kept AS (
  SELECT u.doc_id, string_agg(u.tok, ' ' ORDER BY u.pos) AS text
  FROM u WHERE u.tok NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
  GROUP BY u.doc_id
)
SELECT t.doc_id, CASE WHEN t.text IS NULL THEN NULL ELSE coalesce(kept.text, '') END AS text
FROM t LEFT JOIN kept ON kept.doc_id = t.doc_id
