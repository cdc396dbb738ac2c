-- Post text with each token that is a known form replaced by its top lemma.
WITH lex AS (
  SELECT form AS k, arg_min(lemma, (rank, pos, lemma)) AS v FROM lemma_forms GROUP BY form
), t AS (
  SELECT doc_id, text, regexp_extract_all(text, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+') AS toks FROM stored_posts
), u AS (
  SELECT doc_id, toks[pos] AS tok, pos FROM t, range(1, len(toks) + 1) r(pos) WHERE toks IS NOT NULL
), joined AS (
  SELECT u.doc_id, string_agg(coalesce(lex.v, u.tok), ' ' ORDER BY u.pos) AS text
  FROM u LEFT JOIN lex ON lex.k = u.tok GROUP BY u.doc_id
)
SELECT t.doc_id, CASE WHEN t.text IS NULL THEN NULL ELSE coalesce(joined.text, '') END AS text
FROM t LEFT JOIN joined ON joined.doc_id = t.doc_id
